import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from gradmart import build_session, open_warehouse
from tests.warehouses import LARGE_DATA_SETTINGS, generate_dirty_rows, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    small_data_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # The suite runs hundreds of queries that are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseSerialGC",
    }
    session = build_session("local[*]", small_data_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("dirty"), generate_dirty_rows(seed=1)
    )


@pytest.fixture
def dirty(spark, dirty_folder):
    return open_warehouse(spark, dirty_folder)


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes a warehouse from rows per table. Omitted columns are null, omitted tables empty."""
    return lambda rows: write_warehouse(tmp_path_factory.mktemp("warehouse"), rows)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides: dict[str, str]):
        original_settings = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture
def as_if_large(settings):
    with settings(LARGE_DATA_SETTINGS):
        yield
