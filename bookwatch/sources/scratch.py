"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from bookwatch.sources.files import HadoopFileSystem


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a folder that goes when it ends.
    """
    return _get_checkpoint_dir(
        spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    )


@lru_cache(maxsize=1)
def _get_checkpoint_dir(context: SparkContext, setting: str | None) -> str:
    if setting:
        context.setCheckpointDir(setting)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_uri = Path(tempfile.gettempdir()).resolve().as_uri()
        fs = HadoopFileSystem(SparkSession.active(), temp_uri)
        context.setCheckpointDir(fs.new_temporary_folder(temp_uri))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    parent_dir = get_shared_dir(spark)
    return HadoopFileSystem(spark, parent_dir).new_temporary_folder(parent_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that plans can reuse it without recomputation."""
    get_shared_dir(df.sparkSession)
    # toDF assigns new attribute ids, so joining the result to its source plan is unambiguous.
    return df.toDF(*df.columns).checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `checkpoint` for wide rows and iterative jobs.

    Parquet allows column pruning and gives the optimizer accurate size statistics. A regular
    checkpoint inherits its plan's size estimate, which grows without bound over iterative joins.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
