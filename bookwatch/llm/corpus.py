"""Corpus table schemas and helpers for reading, fold assignment and training data sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
"""Columns required by the operators. Extra columns and double-precision vectors are allowed."""

WORD = r"[^\x20\x09-\x0D]+"
"""Matches a word: a sequence of characters other than ASCII whitespace."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from the corpus in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def normalize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences in `text` and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` of `n_folds` stable folds. Null IDs match none."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def hash_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample up to `size` rows by taking the lowest hashes of the unique `key` column.

    A plain limit would shuffle `size` rows from every partition to a single task. To avoid this,
    count the rows and prefilter on a hash threshold that keeps about `2 * size` in total.
    """
    key_hash = shiftrightunsigned(xxhash64(key, lit(seed)), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash / 2.0**63 <= fraction).orderBy(key_hash).limit(size)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample `(doc_id, text, label)` for up to `max_docs` documents whose `label_col` is 0 or 1.

    Sampling hashes the ID, so it is deterministic and does not read the text column. Duplicate
    IDs resolve to the maximum label (1 on conflict) and the lexicographically greatest text.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled = hash_sample(
        deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_docs,
    )
    texts = docs.select("doc_id", normalize_text("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
