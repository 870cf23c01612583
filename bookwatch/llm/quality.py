"""Classify text quality with boosted trees over document-level statistics.

The features are structural (character classes, lengths, repetition) and use no vocabulary,
so one model serves all languages. Scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from bookwatch.llm.batches import map_text_batches, split_words
from bookwatch.llm.boosting import BoostingConfig, Forest, fit_forest
from bookwatch.llm.corpus import sample_labelled_texts

MAX_TRAINING_DOCS = 30_000
"""Default limit on the number of labelled documents whose features are collected for training."""

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "comma",
    "exclaim",
    "symbol",
    "other",
)
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "doubled_character_share",
    "log_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_trigram_share",
    "log_line_length",
    "finished_line_share",
    "repeated_line_share",
    "compressed_share",
)

# Kinds are looked up by character first, then by Unicode category. Uncased letters count as lower.
_KIND_OF = {
    **dict.fromkeys(".。", "stop"),
    **dict.fromkeys(",;:，、", "comma"),
    **dict.fromkeys("!?", "exclaim"),
    **dict.fromkeys("\t\n\r", "space"),
}
_KIND_OF_CATEGORY = {
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "P": "symbol",
    "S": "symbol",
    "Z": "space",
    "C": "other",
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Ratios with a zero denominator are 0."""
    strings = texts.to_pylist()
    get_kind = cache(_kind_of)
    compressor = zstandard.ZstdCompressor(1)
    char_stats = [_character_statistics(text, get_kind) for text in strings]
    line_stats = [_line_statistics(text, compressor) for text in strings]
    return np.column_stack([char_stats, _word_statistics(texts), line_stats])


def _kind_of(code: int) -> int:
    category = unicodedata.category(chr(code))
    kind = (
        "upper"
        if category == "Lu"
        else _KIND_OF.get(chr(code), _KIND_OF_CATEGORY[category[0]])
    )
    return CHARACTER_KINDS.index(kind)


def _character_statistics(text: str, get_kind: Callable[[int], int]) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    unique_codes, counts = np.unique(codes, return_counts=True)
    kinds = np.fromiter(map(get_kind, unique_codes.tolist()), np.intp)
    num_doubled = np.count_nonzero(codes[1:] == codes[:-1])
    return np.append(
        np.bincount(kinds, counts, len(CHARACTER_KINDS)), num_doubled
    ) / max(len(text), 1)


def _word_statistics(texts: pa.Array) -> np.ndarray:
    doc_idx, words = split_words(texts)
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocab_size = max(len(words.dictionary), 1)
    lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    is_alpha = pc.utf8_is_alpha(words.dictionary).to_numpy(zero_copy_only=False)[
        word_ids
    ]
    word_counts = np.bincount(doc_idx, minlength=len(texts))
    sums = [
        np.bincount(doc_idx, x, len(texts))
        for x in (lengths, lengths < 4, lengths > 19, is_alpha)
    ]

    repetition = np.zeros((len(texts), 4))
    for row, ids in zip(repetition, np.split(word_ids, np.cumsum(word_counts)[:-1])):
        if len(ids):
            frequencies = np.unique(ids, return_counts=True)[1]
            trigrams = np.sort(
                (ids[:-2] * vocab_size + ids[1:-1]) * vocab_size + ids[2:]
            )
            num_repeated = np.count_nonzero(trigrams[1:] == trigrams[:-1])
            row[:] = (
                len(frequencies),
                frequencies.max(),
                (ids[1:] == ids[:-1]).sum(),
                len(ids) - num_repeated,
            )
    ratios = np.column_stack([*sums, repetition]) / np.maximum(word_counts, 1)[:, None]
    return np.column_stack([np.log1p(word_counts), ratios])


def _line_statistics(
    text: str, compressor: zstandard.ZstdCompressor
) -> tuple[float, ...]:
    line_counts = Counter(filter(None, map(str.strip, text.split("\n"))))
    if not line_counts:
        return 0.0, 0.0, 0.0, 0.0
    encoded = text.encode()
    return (
        np.log(len(text) / line_counts.total()),
        sum(count for line, count in line_counts.items() if line[-1] in '.?"。')
        / line_counts.total(),
        sum(len(line) * (count - 1) for line, count in line_counts.items()) / len(text),
        len(compressor.compress(encoded)) / len(encoded),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train boosted trees on at most `max_docs` documents that have a `quality` in `labels`.

    Null labels and labels for unknown documents are ignored. If none remain, all texts score 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    statistics = map_text_batches(extract_features, "array<double>", "text").alias(
        "statistics"
    )
    examples = sample_labelled_texts(docs, labels, "quality", max_docs)
    table = examples.select("doc_id", "label", statistics).toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(table["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, table["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: Forest, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the predicted probability that each text is good quality.

    The score depends only on the text, and a null text is scored as an empty string.
    """
    return docs.withColumn(output_col, _score(model))


def keep_good(docs: DataFrame, model: Forest, threshold: float) -> DataFrame:
    """Filter to rows with a quality score of at least `threshold`, leaving columns unchanged."""
    return docs.filter(_score(model) >= threshold)


def _score(model: Forest) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_statistics(texts)))

    return map_text_batches(score_batch, "double", "text")
