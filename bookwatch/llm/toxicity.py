"""Score toxicity with a sparse linear model that is regularised against identity bias.

The features are words and their stems, so the model generalises across inflections of a slur.
Weights are non-negative, so polite words in a long text can't cancel out abusive ones.

Spark counts features in the labelled sample and selects those associated with toxicity. Only
their counts, of bounded size, are collected for training. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, xxhash64

from bookwatch.llm.batches import map_text_batches, slice_batch, split_words
from bookwatch.llm.boosting import prior_logit, sigmoid
from bookwatch.llm.corpus import sample_labelled_texts
from bookwatch.llm.counterfactual import (
    SparseMatrix,
    Penalties,
    IdentityTermSwapper,
    fit_paired_logistic,
)
from bookwatch.operators.skew import repartition_by_key
from bookwatch.sources.scratch import checkpoint_to_parquet

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
MAX_TERM_COUNT = 2
"""Cap on a word's term frequency in one text, so further repeats add no evidence."""

_TYPICAL_WORD_COUNT = 300
_PAIR_BATCH_SIZE = 256
_SPARSE_SCHEMA = "columns array<int>, values array<double>"


class TrainingConfig(NamedTuple):
    """Training settings, including limits on labelled documents, features and non-zero entries."""

    max_docs: int = 30_000
    max_features: int = 20_000
    max_entries: int = 2_000_000
    penalties: Penalties = Penalties()
    swaps: IdentityTermSwapper = IdentityTermSwapper()


class ToxicityModel(NamedTuple):
    """Linear model with `weights` for `features`, an intercept and a text length coefficient.

    A feature with a trailing space is a whole word; any other is a word prefix.
    """

    features: pa.Array
    weights: np.ndarray
    intercept: float
    length_slope: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability under a 50/50 prior, whatever the label ratio."""
        words = _WordFeatures(texts)
        row, column, value = words.entries(self.features)
        feature_scores = np.bincount(row, value * self.weights[column], len(texts))
        return sigmoid(
            self.intercept + self.length_slope * words.lengths + feature_scores
        )


class _WordFeatures:
    """Features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._owners, chunks = split_words(texts)
        self._chunks = chunks.indices.to_numpy()
        self._distinct = len(chunks.dictionary)
        self.lengths = np.log1p(
            np.bincount(self._owners, minlength=len(texts)) / _TYPICAL_WORD_COUNT
        )

        parts = pc.split_pattern_regex(
            pc.utf8_lower(chunks.dictionary), r"[^\pL\pM\pN]+"
        )
        words = parts.flatten().cast(pa.string())
        chunk_ids = pc.list_parent_indices(parts).to_numpy()
        word_lens = pc.utf8_length(words).to_numpy()
        whole_words = pc.binary_join_element_wise(words.filter(word_lens > 0), "", " ")
        stems = [
            pc.utf8_slice_codeunits(words.filter(word_lens >= n), 0, n)
            for n in STEM_LENGTHS
        ]
        self.features = pa.concat_arrays([whole_words, *stems])
        self._chunk_of = np.concatenate(
            [chunk_ids[word_lens >= n] for n in (1, *STEM_LENGTHS)]
        )

    def entries(self, vocabulary: pa.Array) -> SparseMatrix:
        """Return the sparse document-term count matrix for `vocabulary`, sorted by text."""
        column = pc.index_in(self.features, vocabulary).fill_null(-1).to_numpy()
        order = np.flatnonzero(column >= 0)
        order = order[np.argsort(self._chunk_of[order], kind="stable")]
        offsets = np.searchsorted(self._chunk_of[order], np.arange(self._distinct + 1))
        columns_by_chunk = pa.LargeListArray.from_arrays(offsets, column[order])

        in_vocab = (np.diff(offsets) > 0)[self._chunks]
        counts = _sum_duplicates(
            self._owners[in_vocab], self._chunks[in_vocab], np.ones(in_vocab.sum())
        )
        feature_ids = columns_by_chunk.take(counts.column)
        parents = pc.list_parent_indices(feature_ids).to_numpy()
        clipped = np.minimum(counts.value, MAX_TERM_COUNT)
        return _sum_duplicates(
            counts.row[parents], feature_ids.flatten().to_numpy(), clipped[parents]
        )


def _sum_duplicates(
    row: np.ndarray, column: np.ndarray, value: np.ndarray
) -> SparseMatrix:
    """Sum entries with the same coordinates and return the non-zero results in row order."""
    num_cols = int(column.max(initial=0)) + 1
    flat_indices, inverse = np.unique(row * num_cols + column, return_inverse=True)
    sums = np.bincount(inverse, value).astype(float)
    return SparseMatrix(*np.divmod(flat_indices[sums != 0], num_cols), sums[sums != 0])


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents that have a `toxic` label.

    Texts are deduplicated and null labels are ignored. With no labels, every text scores 0.5.
    """
    labelled_df = sample_labelled_texts(docs, labels, "toxic", config.max_docs)
    deduped_df = labelled_df.groupBy("text").agg(F.max("label").alias("label"))
    sample = checkpoint_to_parquet(
        repartition_by_key(deduped_df.withColumn("lot", xxhash64("text")), "lot")
    )
    selected = _select_toxic_features(sample, config)
    vocabulary = selected["feature"].combine_chunks()
    strength = selected["strength"].to_numpy()

    def vectorize(texts: pa.Array) -> pa.Array:
        words = _WordFeatures(texts)
        fields = [
            *_to_list_arrays(words.entries(vocabulary), len(texts)),
            words.lengths,
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values", "length"])

    features = map_text_batches(
        vectorize, f"{_SPARSE_SCHEMA}, length double", "text"
    ).alias("x")
    examples_df = sample.select("lot", "label", features).select("lot", "label", "x.*")
    table = examples_df.toArrow().sort_by("lot")
    targets = table["label"].to_numpy()
    lengths = table["length"].to_numpy()
    differences = _counterfactual_differences(sample, vocabulary, config)
    # Penalise weaker features more, so the model doesn't learn spurious correlations with abuse.
    penalty_factors = strength.max(initial=0) / strength
    weights, (intercept, slope) = fit_paired_logistic(
        _to_sparse_matrix(table),
        targets,
        differences,
        penalty_factors,
        lengths,
        config.penalties,
    )
    is_active = weights > 0
    return ToxicityModel(
        vocabulary.filter(is_active),
        weights[is_active],
        intercept - prior_logit(targets),
        slope,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add each text's toxicity probability as `output_col`, replacing any column of that name.

    The score depends only on the row's full text. Null text is scored as empty.
    """
    score = map_text_batches(
        lambda texts: pa.array(model.probability(texts)), "double", "text"
    )
    return docs.withColumn(output_col, score)


def _select_toxic_features(sample: DataFrame, config: TrainingConfig) -> pa.Table:
    """Select by chi-square among features in multiple toxic texts, at over twice the clean rate."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in map(batch.__getitem__, slice_batch(batch["text"])):
                words = _WordFeatures(sub_batch["text"])
                features = words.features.unique()
                row, column, _ = words.entries(features)
                label = sub_batch["label"].to_numpy()[row]
                counts = [
                    np.bincount(column[label == n], minlength=len(features))
                    for n in (1, 0)
                ]
                yield pa.record_batch(
                    [features, *counts], ["feature", "toxic", "clean"]
                )

    num_toxic, num_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    toxic_excess = col("toxic") * float(num_clean) - col("clean") * float(num_toxic)
    top_features = (
        sample.mapInArrow(count_features, "feature string, toxic bigint, clean bigint")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic > 1 and toxic * {num_clean} > 2 * clean * {num_toxic}")
        .withColumn("texts", col("toxic") + col("clean"))
        .withColumn("strength", toxic_excess**2 / (col("texts") + 2))
        .orderBy(desc("strength"), length("feature"), "feature")
        .limit(config.max_features)
        .toArrow()
    )
    return top_features.filter(
        np.cumsum(top_features["texts"].to_numpy()) <= config.max_entries
    )


def _counterfactual_differences(
    sample: DataFrame, vocabulary: pa.Array, config: TrainingConfig
) -> SparseMatrix:
    """Return the feature differences caused by swapping identity terms in the sample's sentences.

    Identical differences are collected once and scaled to preserve their total weight. The rest
    of a sentence cancels out, so each pair of terms has only a few distinct differences.
    """
    swapper = config.swaps

    def compute_diffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        pairs = chain.from_iterable(map(swapper.pairs, texts))
        while pair_batch := list(islice(pairs, _PAIR_BATCH_SIZE)):
            old, new = (
                _WordFeatures(pa.array(side)).entries(vocabulary)
                for side in zip(*pair_batch)
            )
            diffs = _sum_duplicates(
                *map(np.concatenate, zip(old, new._replace(value=-new.value)))
            )
            yield pa.record_batch(
                _to_list_arrays(diffs, len(pair_batch)), ["columns", "values"]
            )

    diffs_df = sample.filter(col("text").rlike(swapper.pattern)).mapInArrow(
        compute_diffs, _SPARSE_SCHEMA
    )
    table = (
        diffs_df.groupBy("columns", "values")
        .count()
        .orderBy("columns", "values")
        .toArrow()
    )
    row, column, value = _to_sparse_matrix(table)
    return SparseMatrix(row, column, value * np.sqrt(table["count"].to_numpy())[row])


def _to_list_arrays(matrix: SparseMatrix, num_rows: int) -> list[pa.Array]:
    offsets = np.searchsorted(matrix.row, np.arange(num_rows + 1)).astype(np.int32)
    arrays = matrix.column.astype(np.int32), matrix.value
    return [pa.ListArray.from_arrays(offsets, array) for array in arrays]


def _to_sparse_matrix(table: pa.Table) -> SparseMatrix:
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = pc.list_parent_indices(columns)
    return SparseMatrix(
        rows.to_numpy(), columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
