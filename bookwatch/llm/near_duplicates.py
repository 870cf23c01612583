"""Find groups of near-duplicate documents using min-max hashing and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a signature band share an LSH *bucket*. Each bucket's best-connected
   member is its leader, and the buckets with the same leader form a *neighbourhood*.
3. Each neighbourhood is split into blocks of bounded size, with the leader replicated to each. A
   task compares a block's full shingle sets and emits a spanning forest rather than all pairs.
4. Edges can only be missing in multi-block neighbourhoods, between different components in
   different blocks. An exact prefix filter finds them: two sets can only match if they share one
   of their rarest shingles. Where such shingles still span components, their neighbourhoods are
   split into blocks again, and the blocks are compared pairwise.

A huge group of duplicates is connected to its leader in step 3, and documents that only share a
passage are pruned in step 4, so both take linear work. No candidate is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    dense_rank,
    desc,
    expr,
    least,
    lit,
    struct,
)

from bookwatch.llm.batches import map_text_batches, slice_batch
from bookwatch.llm.corpus import normalize_text
from bookwatch.llm.shingles import MinMaxHash, merge_similar_sets, shingle_sets
from bookwatch.operators.components import connected_components
from bookwatch.operators.ordered import top_per_group
from bookwatch.operators.skew import (
    MaterializedLookup,
    lookup_join,
    salted_join,
    repartition_by_key,
)
from bookwatch.sources.scratch import checkpoint_to_parquet

_BLOCK_KEY = ["leader", "first", "second"]
_BYTES_PER_ROW = 2000
_LINKS_PER_BATCH = 10_000


class SimilarityConfig(NamedTuple):
    """Texts match if their `words`-word shingles have a Jaccard similarity of at least `percent`%.

    A pair exactly at the default threshold shares no bucket with probability (1 - 0.75^4)^40, or
    one in four million.

    Block sizes do not affect the result. Blocks that are compared pairwise (`meeting_block_bytes`)
    are larger, because the number of block pairs falls with the square of their size.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    rows_per_band: int = 4
    block_bytes: int = 400_000
    meeting_block_bytes: int = 4_000_000


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for every row; other columns are ignored.

    `component_id` is the smallest id in the connected component, and that document is `kept`. Null
    texts and texts without words match nothing. Rows with the same id share one component, which
    includes the matches of all their texts. A row with a null id has no component and is kept.
    """
    sketches = checkpoint_to_parquet(
        docs.select("doc_id", _sketch(config)).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 and doc_id is not null")
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("n")
    )
    duplicate_digests = MaterializedLookup.of(digest_groups.filter("n > 1").drop("n"))

    def with_node(rows: DataFrame) -> DataFrame:
        node = expr("if(doc_id is null, null, coalesce(node, doc_id))")
        return lookup_join(rows, duplicate_digests, ["digest"], "left").withColumn(
            "node", node
        )

    representatives = with_node(valid_sketches).filter("node = doc_id")
    bucket_entries = representatives.selectExpr(
        "doc_id", "n_shingles", "weight", "explode(buckets) as bucket"
    )
    members = _collapse_buckets(bucket_entries)
    candidate_ids = members.select("doc_id").distinct()
    texts = docs.select("doc_id", normalize_text("text").alias("text"))
    texts = lookup_join(texts, candidate_ids, ["doc_id"], "left_semi")
    labels = _components(members, checkpoint_to_parquet(texts.distinct()), config)

    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    canonical_ids = lookup_join(labels, min_ids, ["component"], "inner").drop(
        "component"
    )
    return lookup_join(
        with_node(sketches.drop("buckets")), canonical_ids, ["node"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, node) as component_id",
        "coalesce(smallest, node) <=> doc_id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group, with all columns. For a duplicate id, keep the text that sorts first."""
    id_counts = near_duplicate_groups(docs, config).groupBy("doc_id", "kept").count()
    flagged_ids = checkpoint_to_parquet(
        id_counts.filter("doc_id is not null and (not kept or count > 1)")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = lookup_join(
        rows,
        MaterializedLookup.of_stored(flagged_ids.select("doc_id")),
        ["doc_id"],
        "left_anti",
    )
    duplicate_ids = MaterializedLookup.of_stored(
        flagged_ids.filter("kept").select("doc_id")
    )
    if duplicate_ids.count:
        duplicate_rows = lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi")
        deduped = deduped.unionByName(
            top_per_group(duplicate_rows, ["doc_id"], ["row.text"], 1)
        )
    return deduped.select("row.*")


def _sketch(config: SimilarityConfig) -> Column:
    hasher = MinMaxHash(config.bands, config.rows_per_band)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, config.words))
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "weight": pa.array(
                [len(t.as_buffer()) + _BYTES_PER_ROW for t in texts], pa.int64()
            ),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.array(map(hasher.buckets, sets), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_type = (
        "n_shingles bigint, weight bigint, digest binary, buckets array<bigint>"
    )
    return map_text_batches(compute_sketches, return_type, "text").alias("sketch")


def _collapse_buckets(bucket_entries: DataFrame) -> DataFrame:
    """Replace each shared `bucket` with its `leader` to reduce the number of rows per document."""
    bucket_sizes = bucket_entries.groupBy("bucket").count().filter("count > 1")
    shared_entries = lookup_join(bucket_entries, bucket_sizes, ["bucket"], "inner")
    connectivity = F.sum("count").over(Window.partitionBy("doc_id"))
    scored = checkpoint_to_parquet(
        shared_entries.withColumn("reach", connectivity).drop("count")
    )
    leaders = scored.groupBy("bucket").agg(
        expr("max(struct(reach, doc_id)).doc_id as leader")
    )
    with_leaders = lookup_join(scored, leaders, ["bucket"], "inner")
    return checkpoint_to_parquet(with_leaders.drop("bucket", "reach").distinct())


def _components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for the members that have at least one match."""
    num_blocks = _num_blocks(config.block_bytes).alias("blocks")
    block_counts = MaterializedLookup.of(
        members.groupBy("leader").agg(num_blocks).filter("blocks > 1")
    )
    block_ids_expr = "if(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    with_block_counts = lookup_join(members, block_counts, ["leader"], "left").fillna(
        {"blocks": 1}
    )
    assignments = with_block_counts.selectExpr(
        "leader",
        "0L as first",
        f"explode({block_ids_expr}) as second",
        "doc_id",
        "doc_id as component",
        "doc_id = leader as leads",
    )
    labels = connected_components(_confirmed_links(assignments, texts, config))
    if not block_counts.count:
        return labels

    multi_block_members = lookup_join(members, block_counts, ["leader"], "left_semi")
    component_lookup = MaterializedLookup.of_stored(labels).renamed(
        "doc_id", "component"
    )
    multi_block_members = lookup_join(
        multi_block_members, component_lookup, ["doc_id"], "left"
    )
    multi_block_members = multi_block_members.withColumn(
        "component", coalesce("component", "doc_id")
    )
    candidates = _filter_cross_component_rows(
        _prefix_filter_buckets(
            _filter_cross_component_rows(multi_block_members, "leader"), texts, config
        ),
        "bucket",
    )
    if candidates.isEmpty():
        return labels
    cross_block_edges = _confirmed_links(
        _across_blocks(_collapse_buckets(candidates), config), texts, config
    )
    return connected_components(
        labels.toDF("node", "neighbour").union(cross_block_edges)
    )


def _num_blocks(size: Column | int, condition: str = "true") -> Column:
    """Count the `size`-byte blocks for rows matching `condition`, at most one per two documents."""
    weight = expr(f"if({condition}, weight, null)")
    return ceil(least(F.sum(weight) / size, count(weight) / 2))


def _cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one component, with their `count`."""
    spans_components = expr("min(component) < max(component) as spans")
    return (
        rows.groupBy(key)
        .agg(spans_components, count("*").alias("count"))
        .filter("spans")
        .drop("spans")
    )


def _filter_cross_component_rows(rows: DataFrame, key: str) -> DataFrame:
    checkpointed = checkpoint_to_parquet(rows)
    return lookup_join(
        checkpointed, _cross_component_keys(checkpointed, key), [key], "left_semi"
    )


def _prefix_filter_buckets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Emit each member's rarest shingles as `bucket` keys. Matching members share at least one.

    For threshold t, sets x and y match only if their overlap is at least t / (1 + t) of |x| + |y|.
    |y| is bounded below by both t |x| and the size of x's smallest neighbour. The rarest shared
    shingle has all the other shared ones after it, which bounds the prefix length. Shingles that
    occur in only one component need not be ranked.
    """

    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = (
            shingles.view(np.int64) for shingles in shingle_sets(batch, config.words)
        )
        return pa.array(sets, pa.list_(pa.int64()))

    min_sizes = members.groupBy("leader").agg(F.min("n_shingles").alias("least"))
    docs = (
        lookup_join(members, min_sizes, ["leader"], "inner")
        .groupBy("doc_id", "component")
        .agg(F.max("weight").alias("weight"), F.min("least").alias("least"))
    )
    with_texts = lookup_join(texts, docs, ["doc_id"], "inner")
    shingles = map_text_batches(compute_shingles, "array<bigint>", "text").alias(
        "shingles"
    )
    min_match_size_expr = f"greatest(least, {config.percent}L * size(shingles) div 100)"
    sets = with_texts.select(*docs.columns, shingles).selectExpr(
        "*",
        "xxhash64(shingles) as set_id",
        f"size(shingles) + {min_match_size_expr} as both_sizes",
    )
    occurrences = checkpoint_to_parquet(sets).selectExpr(
        "* except (shingles)", "explode(shingles) as bucket"
    )
    frequency_window = Window.partitionBy("doc_id", "set_id").orderBy(
        desc("count"), "bucket"
    )
    return (
        lookup_join(
            occurrences,
            _cross_component_keys(occurrences, "bucket"),
            ["bucket"],
            "inner",
        )
        .withColumn("place", dense_rank().over(frequency_window))
        .filter(f"{100 + config.percent}L * place >= {config.percent} * both_sizes")
        .select("doc_id", "component", "weight", "bucket")
    )


def _across_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each block of the smaller components with every block in the same neighbourhood."""
    weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = weights.groupBy("leader").agg(
        expr("max(struct(weight, component)).component main")
    )
    is_largest = expr("component = main")
    flagged = lookup_join(members, largest, ["leader"], "inner").withColumn(
        "leads", is_largest
    )
    # Blocks of the largest component gain nothing from exceeding the blocks they are paired with.
    size = expr(f"greatest({config.block_bytes}, sum(if(leads, 0, weight)))")
    block_counts = flagged.groupBy("leader").agg(
        _num_blocks(least(size, lit(config.meeting_block_bytes)), "leads").alias(
            "major"
        ),
        _num_blocks(config.meeting_block_bytes, "not leads").alias("minor"),
    )
    block_id_expr = "if(leads, minor + pmod(xxhash64(doc_id), major), pmod(xxhash64(doc_id), minor))"
    paired_blocks_expr = "sequence(0, minor + if(leads, 0, major) - 1)"
    return (
        lookup_join(flagged, block_counts, ["leader"], "inner")
        .selectExpr(
            "*", f"{block_id_expr} as own", f"explode({paired_blocks_expr}) as other"
        )
        .selectExpr("*", "least(own, other) as first", "greatest(own, other) as second")
        .select(*_BLOCK_KEY, "doc_id", "component", "leads")
    )


def _confirmed_links(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(node, neighbour)` edges that merge the components connected within each block."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in map(batch.__getitem__, slice_batch(batch["text"])):
                block_keys = zip(*(chunk[name].to_pylist() for name in _BLOCK_KEY))
                sets = shingle_sets(chunk["text"], config.words)
                yield from zip(block_keys, chunk["component"].to_pylist(), sets)

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, block in groupby(iter_rows(batches), key=lambda row: row[0]):
            _, old_labels, sets = zip(*(row for row in block if len(row[2])))
            new_labels = merge_similar_sets(sets, np.array(old_labels), config.percent)
            yield from {
                (old, new) for old, new in zip(old_labels, new_labels) if old != new
            }

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["node", "neighbour"]
            )

    with_texts = salted_join(assignments, texts, ["doc_id"], "inner")
    blocks = repartition_by_key(with_texts, *_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, desc("leads")
    )
    return checkpoint_to_parquet(
        blocks.mapInArrow(verify_candidates, "node bigint, neighbour bigint")
    )
