"""Independent reference queries in DuckDB SQL, used to validate the results of Spark jobs.

Each query lives next to its job's module, in `sql/<job name>.sql`, and references tables by name.
"""

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable, name: str | None = None) -> str | None:
    """Return a job's reference SQL, or None if it has no SQL equivalent. `name` overrides the file name."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{name or job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
