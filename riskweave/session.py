"""SparkSession helpers and settings tuned for these jobs. The settings do not affect results."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen can exceed on very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default INT96, this type has Parquet statistics, so filters on load timestamps can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_overrides_lock = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting within a ``with`` block.

    Overrides are reference-counted: if blocks overlap across threads, the last to exit restores the original value.
    """
    key = (spark, name)
    with _overrides_lock:
        original_value, ref_count = _active_overrides.get(key) or (
            spark.conf.get(name, None),
            0,
        )
        _active_overrides[key] = (original_value, ref_count + 1)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            _, ref_count = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = (original_value, ref_count - 1)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
