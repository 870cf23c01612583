"""Mix sources to target weights using weighted fair queueing, in native Spark SQL.

Each source is a queue of documents, reshuffled for every repeat. A document's virtual finish time
is its source's cumulative word count, including that document, divided by the source's target.
Serving all queues in finish time order keeps every prefix of the mix close to the weights. The
mix ends when the budget is exhausted.

Only ids and sizes are queued. All running sums are computed in blocks, so neither a dominant
source nor millions of small ones end up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from bookwatch.llm.corpus import WORD, normalize_text
from bookwatch.operators.ordered import top_per_group, with_preceding_aggregates
from bookwatch.operators.skew import MaterializedLookup, lookup_join
from bookwatch.sources.scratch import checkpoint, checkpoint_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights keyed by source name (0 if absent), or assigned round-robin to the sorted sources."""

_ROW_KEY = ["row_id", "row_hash"]


@dataclass(frozen=True)
class Mix:
    """A planned mix. `schedule` has a row for each use of a document, with its `position`."""

    docs: DataFrame
    sizes: DataFrame
    sources: MaterializedLookup
    schedule: DataFrame

    def documents(self, position: str | None = "position") -> DataFrame:
        """Return the input rows, once per scheduled use. Sort by `position` for training order.

        The position column is 0-based and replaces any input column of the same name. Pass None
        to omit it.
        """
        keyed = self.docs.select(*_row_key(), struct("*").alias("row"))
        scheduled = top_per_group(keyed, _ROW_KEY, _ROW_KEY, 1).join(
            self.schedule.hint("merge"), _ROW_KEY
        )
        if position:
            scheduled = scheduled.withColumn(
                "row", col("row").withField(position, col("position"))
            )
        return scheduled.select("row.*")

    def usage(self) -> DataFrame:
        """Report each document's `size` and words `taken`, with its source's size and `target`.

        Rows with the same id, source and text are deduplicated and their usage is summed.
        """
        usage_totals = self.schedule.groupBy(*_ROW_KEY).agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        docs = (
            self.sizes.distinct()
            .join(usage_totals, _ROW_KEY, "left")
            .fillna({"taken": 0})
        )
        return lookup_join(docs, self.sources, ["queue"], "inner").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_position",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `budget` times the words in `docs`, using each row up to `max_repeats` times.

    The budget is allocated to sources by weight. A source that can't supply its share is capped
    at its capacity, and the remainder is redistributed. Documents are never split and each queue
    stops at its target, so a source deviates from its target by less than one of its documents.

    A null source is treated as its own source and sorts last. Documents without words, including
    null texts, are never selected. Duplicate rows count separately. The plan depends on `seed`
    but not on partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "A mix needs weights and a budget of 0 or more, and at least one repeat."
        )
    word_count = regexp_count(normalize_text("text"), lit(WORD)).cast("bigint")
    # Use a null-safe join key, since the source name may be null.
    queue_key = coalesce(concat(lit("0"), "source"), lit("1"))
    sizes = checkpoint_to_parquet(
        docs.select(
            "doc_id",
            "source",
            *_row_key(),
            queue_key.alias("queue"),
            word_count.alias("size"),
        )
    )
    queues = checkpoint(sizes.groupBy("queue").agg(F.sum("size").alias("source_size")))
    sources = MaterializedLookup.of(
        _with_target_sizes(_with_weights(queues, weights), budget, max_repeats)
    )
    return Mix(docs, sizes, sources, _build_schedule(sizes, sources, max_repeats, seed))


def _row_key() -> list[Column]:
    row_id = coalesce("doc_id", lit(0))
    return [
        row_id.alias("row_id"),
        xxhash64("doc_id", "source", "text").alias("row_hash"),
    ]


def _with_weights(queues: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        queue_keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = map_from_arrays(
            lit(queue_keys), lit([float(w) for w in weights.values()])
        )
        weight = coalesce(try_element_at(weight_map, "queue"), lit(0.0))
        return queues.withColumn("weight", weight)
    indexed = with_preceding_aggregates(
        queues, [], ["queue"], {"place": (F.sum, lit(1))}
    )
    weight_index = coalesce("place", lit(0)) % len(weights)
    weight = get(lit([float(w) for w in weights]), weight_index.cast("int"))
    return checkpoint(indexed.withColumn("weight", weight).drop("place"))


def _with_target_sizes(queues: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate source targets by water-filling: `level` words per unit of weight, up to capacity.

    Sources saturate in order of capacity per unit of weight. Assuming the first k are saturated
    gives a lower bound on the level that is exact for the correct k, so the maximum is used.
    """
    queues = queues.withColumn("capacity", col("source_size") * max_repeats)
    total_words, total_weight = (
        queues.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    prefix_sums = with_preceding_aggregates(
        queues.filter("weight > 0"),
        [],
        [col("capacity") / col("weight"), "queue"],
        {"full_words": (F.sum, col("capacity")), "full_weight": (F.sum, col("weight"))},
    ).fillna(0)
    candidate_levels = try_divide(
        budget * total_words - col("full_words"), total_weight - col("full_weight")
    )
    level = prefix_sums.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least(col("weight") * level, col("capacity"))
    return queues.select("queue", "source_size", target.alias("target"))


def _build_schedule(
    sizes: DataFrame, sources: MaterializedLookup, max_repeats: int, seed: int
) -> DataFrame:
    """Order document uses by virtual finish time and keep the earliest up to the budget."""
    num_blocks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        sizes.filter("size > 0")
        .select(
            *_ROW_KEY,
            "queue",
            "size",
            expr(f"explode(sequence(1, {max_repeats})) as repeat"),
        )
        .withColumn(
            "lot", shiftrightunsigned(xxhash64("row_hash", "repeat", lit(seed)), 2)
        )
        .withColumn(
            "block", expr(f"repeat * {num_blocks}L + lot div {2**62 // num_blocks + 1}")
        )
    )
    queued = with_preceding_aggregates(
        entries,
        ["queue"],
        ["lot", *_ROW_KEY],
        {"sent": (F.sum, col("size"))},
        block=col("block"),
    )
    finish_times = (
        lookup_join(queued, sources, ["queue"], "inner")
        .fillna({"sent": 0})
        .filter("sent < target")
        .selectExpr(*_ROW_KEY, "queue", "size", "(sent + size) / target as finish")
    )
    schedule = with_preceding_aggregates(
        finish_times,
        [],
        ["finish", "queue"],
        {"spent": (F.sum, col("size")), "position": (F.sum, lit(1))},
    ).fillna(0, ["spent", "position"])
    word_budget = round(sources.rows.agg(F.sum("target")).first()[0] or 0)
    return checkpoint_to_parquet(
        schedule.filter(col("spent") < word_budget).select(
            *_ROW_KEY, "size", "position"
        )
    )
