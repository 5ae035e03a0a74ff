"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on the cluster's storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and length, which change when the path is overwritten."""
        status = self._files.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def folders(self) -> list[str]:
        """Return the names of the immediate subfolders."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path)
            if status.isDirectory()
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri())
