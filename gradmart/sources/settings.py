"""Temporary overrides of Spark session configuration."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Per (session, config key): the number of active overrides and the original value to restore.
_OVERRIDE_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_VALUES: dict[tuple[SparkSession, str], str] = {}
_OVERRIDE_LOCK = Lock()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a config value, restoring the original when the last overlapping context exits."""
    override_key = spark, key
    with _OVERRIDE_LOCK:
        if not _OVERRIDE_COUNTS[override_key]:
            _ORIGINAL_VALUES[override_key] = spark.conf.get(key)
            spark.conf.set(key, value)
        _OVERRIDE_COUNTS[override_key] += 1
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            _OVERRIDE_COUNTS[override_key] -= 1
            if not _OVERRIDE_COUNTS[override_key]:
                del _OVERRIDE_COUNTS[override_key]
                spark.conf.set(key, _ORIGINAL_VALUES.pop(override_key))
