"""Exact substring and edit distance joins that avoid a cross join.

Both take two DataFrames of distinct, non-empty strings in a `text` column. An equi-join on short
hashed signatures generates candidates with no false negatives and few false positives, which are
then verified against the full text. Spark's size estimates miss the growth from exploding texts
into signatures, so those joins force a shuffle instead of allowing an automatic broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    every,
    explode,
    expr,
    isnotnull,
    levenshtein,
    lit,
    min_by,
    substr,
    xxhash64,
)

from bookwatch.functions.columns import with_pushdown_barrier
from bookwatch.operators.ordered import with_preceding_aggregates
from bookwatch.operators.skew import (
    MaterializedLookup,
    lookup_join,
    many_to_many_join,
    repartition_by_key,
)
from bookwatch.sources.scratch import checkpoint, checkpoint_to_parquet

GRAM_WIDTHS = (1, 2, 4, 8, 16, 32)
SEGMENT_WIDTH = 32
BATCH_GROWTH_FACTOR = 4


def containment_join(
    left: DataFrame, right: DataFrame, enough: int | None = None
) -> DataFrame:
    """Return all `(left_text, right_text)` pairs where one is a substring of the other.

    A text can only be a substring of one that has all its byte n-grams, so its join key is the
    n-gram that is rarest on the other side. N-grams are as wide as the text allows, which keeps
    the rarest one selective even when many texts share a word or a long substring.

    A short text may occur in nearly all others. To stop early, set `enough` and give `right` a
    `priority` column. Each left text is then checked against the right texts by descending
    priority, in growing batches, until at least `enough` of them contain it. All right texts that
    are substrings of the left text are still returned.
    """
    texts = left.selectExpr("text", "true as is_left", "null as priority").union(
        right.selectExpr("text", "false", "priority" if enough else "0")
    )
    max_width_expr = (
        f"array_max(filter(array{GRAM_WIDTHS}, width -> width <= octet_length(text)))"
    )
    derived_cols = {
        "id": xxhash64("text"),
        "bytes": col("text").cast("binary"),
        "own_width": expr(max_width_expr),
    }
    texts = checkpoint(repartition_by_key(texts.withColumns(derived_cols), "id"))
    used_widths = lit(texts.agg(collect_set("own_width")).first()[0]).cast("array<int>")
    valid_widths = F.filter(used_widths, lambda width: width <= col("own_width"))
    index_ngrams = _hash_ngrams(texts, explode(valid_widths), col("is_left"))
    probe_ngrams = _hash_ngrams(texts, col("own_width"), ~col("is_left"))

    ngram_counts = index_ngrams.groupBy("gram").agg(count("*").alias("holders"))
    rarest_ngrams = (
        lookup_join(probe_ngrams, checkpoint(ngram_counts), ["gram"], "left")
        .groupBy("is_left", "id")
        .agg(
            min_by("gram", "holders").alias("gram"),
            F.min("holders").alias("holders"),
            every(isnotnull("holders")).alias("ok"),
        )
        .filter("ok")
    )
    needles = MaterializedLookup.of(
        rarest_ngrams.join(texts, ["is_left", "id"]).selectExpr(
            "gram", "not is_left as is_left", "text as needle", "holders"
        )
    )
    if not enough:
        return _find_substring_matches(index_ngrams, needles, texts).drop("is_left")

    candidates = lookup_join(
        index_ngrams, needles, ["gram", "is_left"], "left_semi"
    ).distinct()
    rank_aggs = {"place": (F.sum, lit(1))}
    ranked = with_preceding_aggregates(
        candidates, ["gram"], [desc("priority"), "id"], rank_aggs
    )
    ranked = checkpoint_to_parquet(
        ranked.withColumn("place", expr("if(is_left, 0, nvl(place, 0))"))
    )
    batch_results = []
    start = 0
    stop = enough * BATCH_GROWTH_FACTOR
    while not batch_results or needles.count:
        batch = ranked.filter(f"place >= {start} and place < {stop}")
        batch_results.append(
            checkpoint_to_parquet(_find_substring_matches(batch, needles, texts))
        )
        pairs = reduce(DataFrame.union, batch_results)
        match_counts = (
            pairs.filter("not is_left")
            .groupBy(col("left_text").alias("needle"))
            .count()
        )
        pending = needles.rows.filter(f"not is_left and holders > {stop}")
        needles = MaterializedLookup.of(
            pending.join(
                match_counts.filter(f"count >= {enough}"), "needle", "left_anti"
            )
        )
        start, stop = stop, stop * BATCH_GROWTH_FACTOR
    return pairs.drop("is_left")


def _find_substring_matches(
    index_ngrams: DataFrame, needles: MaterializedLookup, texts: DataFrame
) -> DataFrame:
    """Join texts to search strings (`needles`) on n-gram and keep the true substring matches."""
    candidates = lookup_join(index_ngrams, needles, ["gram", "is_left"], "inner")
    pairs = (
        candidates.select("is_left", "id", "needle")
        .distinct()
        .join(texts, ["is_left", "id"])
    )
    # Equal texts match in both directions; keep only one to avoid duplicates.
    return pairs.filter(
        "contains(text, needle) and (is_left or text != needle)"
    ).selectExpr(
        "if(is_left, text, needle) as left_text",
        "if(is_left, needle, text) as right_text",
        "is_left",
    )


def _hash_ngrams(texts: DataFrame, width: Column, side: Column) -> DataFrame:
    """Explode each text into byte n-grams, hashed together with the join `side` they apply to."""
    return (
        texts.withColumn("width", width)
        .withColumn("start", expr("explode(sequence(1, length(bytes) - width + 1))"))
        .withColumn("gram", xxhash64(side, substr("bytes", "start", "width")))
        .select("is_left", "id", "priority", "gram")
    )


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return all `(left_text, right_text, distance)` within a Levenshtein distance of `max_edits`.

    For any such pair, the segments at a given position can be made equal by deleting at most
    `max_edits` characters from each. Distinct segments are matched on these deletion signatures,
    which is linear in text length. Each left text is then compared only with the right texts that
    match its most selective segment, so a common substring never causes a cross product.
    """
    left_segments = checkpoint(_pieces(left, slack=0))
    right_segments = checkpoint(_pieces(right, slack=max_edits))

    left_signatures = _with_deletion_signatures(
        left_segments.select("piece_id", "place", "piece").distinct(), max_edits
    )
    segment_counts = right_segments.groupBy("piece_id", "place", "piece").agg(
        count("*").alias("crowd")
    )
    right_signatures = _with_deletion_signatures(
        segment_counts, max_edits
    ).withColumnRenamed("piece_id", "near_id")
    segment_matches = checkpoint(
        many_to_many_join(right_signatures, left_signatures.distinct(), ["signature"])
        .select("piece_id", "near_id", "crowd")
        .distinct()
    )

    candidate_counts = segment_matches.groupBy("piece_id").agg(
        F.sum("crowd").alias("crowd")
    )
    rarest_segments = (
        lookup_join(
            left_segments.select("id", "piece_id"),
            candidate_counts,
            ["piece_id"],
            "left",
        )
        .groupBy("id")
        .agg(min_by("piece_id", coalesce("crowd", lit(0))).alias("piece_id"))
    )
    right_index = right_segments.selectExpr("piece_id as near_id", "id as right_id")
    left_probes = checkpoint(
        many_to_many_join(checkpoint(rarest_segments), segment_matches, ["piece_id"])
    )
    candidates = many_to_many_join(right_index, left_probes, ["near_id"])
    left_texts = left.selectExpr("xxhash64(text) as id", "text as left_text")
    right_texts = right.selectExpr("xxhash64(text) as right_id", "text as right_text")
    return (
        candidates.select("id", "right_id")
        .distinct()
        .join(left_texts, "id")
        .join(right_texts, "right_id")
        .withColumn(
            "distance",
            with_pushdown_barrier(levenshtein("left_text", "right_text", max_edits)),
        )
        .filter("distance >= 0")
        .select("left_text", "right_text", "distance")
    )


def _pieces(texts: DataFrame, slack: int) -> DataFrame:
    """Split texts into fixed-width segments from the start, plus a suffix segment (`place` < 0).

    A text shorter than `SEGMENT_WIDTH` yields a single segment. With `slack`, positions are
    generated as if the text were that many characters longer.
    """
    length_expr = f"(length(text) + {slack})"
    positions_expr = f"""concat(
        sequence(1, greatest(1, {length_expr} - {SEGMENT_WIDTH} + 1), {SEGMENT_WIDTH}),
        if({length_expr} > {SEGMENT_WIDTH}, array(-{SEGMENT_WIDTH}), array()))"""
    return (
        texts.selectExpr("text", f"explode({positions_expr}) as place")
        .selectExpr(
            "xxhash64(text) as id",
            "place",
            f"substr(text, place, {SEGMENT_WIDTH}) as piece",
        )
        .withColumn("piece_id", xxhash64("place", "piece"))
    )


def _with_deletion_signatures(segments: DataFrame, max_edits: int) -> DataFrame:
    """Explode each segment into one `signature` per way of deleting up to `max_edits` characters."""
    variants = repartition_by_key(segments, "piece_id").withColumn("cut", lit(1))
    for _ in range(max_edits):
        # Deleting just past the end is a no-op, which keeps the variants with fewer deletions.
        variants = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(piece) + 1))")
        ).withColumn("piece", expr("overlay(piece, '', cut, 1)"))
    return variants.withColumn("signature", xxhash64("place", "piece")).drop(
        "place", "piece", "cut"
    )
