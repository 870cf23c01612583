"""From raw documents to the manifest of packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage consumes the previous stage's output and is checkpointed to shared storage before the
next begins, so executor loss reruns a few tasks but never an earlier stage. Every stage except the
last preserves its input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from bookwatch.llm.corpus import read_table
from bookwatch.llm.near_duplicates import drop_near_duplicates
from bookwatch.llm.quality import keep_good
from bookwatch.llm.queries import (
    MIN_QUALITY,
    packing_manifest,
    quality_model,
    training_mix,
)
from bookwatch.llm.secret_scan import redact_secrets
from bookwatch.session import build_session
from bookwatch.sources.scratch import checkpoint_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality model for the `sf_dir` corpus. Null text counts as empty."""
    return keep_good(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest id) per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence in the training mix. Documents with no words are dropped."""
    return training_mix(docs).documents(position=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest for all rows, including repeats. Null text is just an end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the corpus in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the manifest, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
