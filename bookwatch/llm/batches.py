"""Helpers for processing Arrow text batches on executors with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from bookwatch.llm.corpus import normalize_text

SLICE_BYTES = 1 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few slices, unless the session already configures it.

    Several copies of each batch are held off-heap, so Spark's default uses too much memory.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(4 * SLICE_BYTES))


def slice_batch(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield batch slices of about `target_bytes` bytes. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to slices of `text` in an Arrow UDF, passing nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_batch(texts)])

    limit_batches(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(normalize_text(text))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split `texts` on ASCII whitespace and return each word's text index and the words in order.

    Words are dictionary-encoded so that expensive operations run once per distinct word.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return text_indices, words.filter(is_word).dictionary_encode()
