"""Spark session setup for the CLI, and library-specific configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.bookwatch.maxGroupRows"
TASK_ROWS = "spark.bookwatch.taskRows"
MAX_BROADCAST_BYTES = "spark.bookwatch.maxBroadcastBytes"

_MEGABYTE = 1024 * 1024

# These only affect performance and cleanup; results are the same on any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, so time filters get no data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `conf`."""
    builder = SparkSession.builder.appName("bookwatch").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target row count for tasks that must hold entire groups."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * _MEGABYTE)))
