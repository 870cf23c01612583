"""Read raw console log files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from bookwatch.operators.ordered import with_preceding_aggregates


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `collector_id, line_no, line`.

    The collector id is parsed from the file name prefix, as in `7.log` or `7-2026-07.log`, and
    defaults to 0. Each collector's files are ordered by path. Large files are read in splits, and
    lines are numbered consecutively across splits.
    """
    collector_id = regexp_extract("_metadata.file_name", r"^\d+", 0).try_cast("bigint")
    lines = spark.read.text(path, lineSep="\n").select(
        coalesce(collector_id, lit(0)).alias("collector_id"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_split"),
        col("value").alias("line"),
    )
    order_cols = ["file_path", "file_block_start", "place_in_split"]
    indexed_lines = with_preceding_aggregates(
        lines, ["collector_id"], order_cols, {"above": (F.sum, lit(1))}
    )
    return indexed_lines.selectExpr(
        "collector_id", "coalesce(above, 0) + 1 as line_no", "line"
    )
