"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from excerpts of its labelled texts. A
text is compressed with every dictionary and assigned the language with the smallest output, unless
the runner-up is too close. Identification takes one pass over the documents and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bookwatch.llm.batches import limit_batches
from bookwatch.llm.corpus import normalize_text
from bookwatch.operators.ordered import top_per_group
from bookwatch.operators.skew import lookup_join

UNDETERMINED = "und"

CHUNK_BYTES = 512
"""Texts are compressed in chunks, or a long text would match itself more than the dictionary."""

MIN_MARGIN = 0.02
"""Default minimum gap between the two smallest compressed sizes, as a fraction of the larger."""

_COMPRESSION_LEVEL = 6
_ROWS_PER_SALT_BUCKET = 10
# Up to 40 words. Long words count as several, which bounds the excerpt length.
_EXCERPT = "(?:[^ ]{1,10} ?){1,40}"


class SamplingConfig(NamedTuple):
    """Sampling limits: each dictionary uses at most `excerpts` excerpts from `docs` documents."""

    docs: int = 2000
    excerpts: int = 1200
    max_languages: int = 500


def train_dictionaries(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` in `docs`, ordered by descending document count.

    Rows with a null language or no letters contribute no excerpts. Raises `ValueError` if there
    are more than `max_languages` languages, since every task holds all dictionaries.
    """
    labelled = docs.filter("lang is not null").select(
        "lang", xxhash64("doc_id").alias("lot"), "text"
    )
    language_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [
        row.lang for row in language_counts.limit(config.max_languages + 1).collect()
    ]
    if len(languages) > config.max_languages:
        raise ValueError(
            f"The documents have more than {config.max_languages} languages."
        )

    sampled_keys = _sample_per_language(labelled.drop("text"), config.docs)
    raw_excerpt = explode(regexp_extract_all(_normalized_words(), lit(_EXCERPT), 0))
    excerpts = (
        lookup_join(labelled, sampled_keys, ["lang", "lot"], "left_semi")
        .select("lang", raw_excerpt.alias("words"))
        .selectExpr(
            "lang",
            "array_join(array_distinct(split(trim(words), ' ')), ' ') as excerpt",
        )
        .distinct()
        .withColumn("lot", xxhash64("excerpt"))
    )
    sampled_excerpts = _sample_per_language(excerpts, config.excerpts)
    content = array_join(
        sort_array(collect_list(struct("lot", "excerpt")))["excerpt"], " "
    )
    content_by_lang = dict(sampled_excerpts.groupBy("lang").agg(content).collect())
    return {
        lang: f" {content_by_lang[lang]} ".encode()
        for lang in languages
        if lang in content_by_lang
    }


def _sample_per_language(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows per language by the `lot` hash, salting to avoid skew."""
    num_buckets = ceil(max_rows / _ROWS_PER_SALT_BUCKET)
    salted = df.withColumn("lane", pmod("lot", lit(num_buckets)))
    return top_per_group(
        salted, ["lang", "lane"], ["lot"], max_rows // num_buckets
    ).drop("lane")


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Identify the language of each full `text`, adding or replacing four columns.

    `closest_language` has the smallest compressed size, with ties going to the earlier dictionary.
    `margin` is its relative lead over the runner-up, and `confidence` is its softmax score across
    all languages, from 0 to 1. `language` is the closest language, or 'und' if the margin is below
    `min_margin`. If the text is null or has no letters, or there are no dictionaries, both
    language columns are 'und' and the confidence is 0.
    """
    languages = list(dictionaries)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )
    arrow_type = pa.struct(
        {
            "closest_language": pa.string(),
            "margin": pa.float64(),
            "confidence": pa.float64(),
        }
    )

    def classify_text(
        text: bytes, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, float]:
        if not text or not compressors:
            return UNDETERMINED, 0.0, 0.0
        # Repeat very short texts, which zstd would otherwise store raw with any dictionary.
        text *= 1 + 64 // len(text)
        chunks = [
            text[offset : offset + CHUNK_BYTES]
            for offset in range(0, len(text), CHUNK_BYTES)
        ]
        sizes = np.array(
            [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
        )
        best, runner_up = np.sort([*sizes, np.inf])[:2]
        confidence = 1 / np.exp(best - sizes).sum()
        return languages[sizes.argmin()], 1 - best / runner_up, confidence

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_compressor(content) for content in broadcast_dicts.value]
        for texts in batches:
            yield pa.array(
                (classify_text(text.as_py(), compressors) for text in texts), arrow_type
            )

    limit_batches(docs.sparkSession)
    schema = "closest_language string, margin double, confidence double"
    prediction = arrow_udf(classify_batches, schema).asNondeterministic()(
        _normalized_words().cast("binary")
    )
    inputs = docs.drop("language", *arrow_type.names)
    classified = inputs.select(struct("*").alias("row"), prediction.alias("found"))
    confident_language = when(
        col("found.margin") >= min_margin, col("found.closest_language")
    )
    return classified.select(
        "row.*", "found.*", confident_language.otherwise(UNDETERMINED).alias("language")
    )


def _normalized_words() -> Column:
    """Return the lowercased words of `text`, each between spaces; empty if it has no letters."""
    padded = concat(lit(" "), lower("text"), lit(" "))
    words = regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
    return normalize_text(when(col("text").rlike(r"\p{L}"), words))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)
