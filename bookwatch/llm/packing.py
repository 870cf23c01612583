"""Pack document pieces into as few training sequences as possible, without splitting them.

A sequence holds at most two *large* pieces (longer than a third of its capacity), so these are
paired by greedy matching. The smaller pieces are then packed with best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned from a length histogram,
with identically filled sequences grouped into ranges. The plan's size is bounded by the capacity
rather than the corpus. Spark then numbers the pieces of each length, and that index determines a
piece's placement. The result matches packing the whole corpus at once, regardless of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from bookwatch.operators.ordered import with_preceding_aggregates
from bookwatch.sources.scratch import checkpoint_to_parquet


class Placement(NamedTuple):
    """An assignment of `count` pieces of one `length` to consecutive sequences from id `first`.

    Each sequence holds `per_sequence` of these pieces, starting at `offset`.
    """

    length: int
    count: int
    first: int
    per_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """A range of `count` sequences starting at id `first`, each with remaining capacity `gap`."""

    gap: int
    first: int
    count: int


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from the number of pieces of each length, from 1 to `capacity`."""
    plan, ranges, next_sequence_id = [], [], 0
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if 3 * length > capacity
    }
    for lengths, count in _pair_pieces(large_counts, capacity):
        for i, length in enumerate(lengths):
            plan.append(Placement(length, count, next_sequence_id, 1, sum(lengths[:i])))
        insort(ranges, _SequenceRange(capacity - sum(lengths), next_sequence_id, count))
        next_sequence_id += count

    insort(
        ranges, _SequenceRange(capacity, next_sequence_id, sum(length_counts.values()))
    )
    for length in sorted(length_counts.keys() - large_counts.keys(), reverse=True):
        plan.extend(_best_fit(length, length_counts[length], ranges, capacity))
    return plan


def _pair_pieces(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Repeatedly pair the longest remaining piece with the longest other piece that still fits."""
    remaining = Counter(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        num_candidates = len(lengths) - (remaining[longest] == 1)
        num_fitting = bisect_right(lengths, capacity - longest, hi=num_candidates)
        group = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
        count = min(remaining[length] // group.count(length) for length in group)
        yield group, count
        for length in group:
            remaining[length] -= count
            if not remaining[length]:
                lengths.pop(bisect_left(lengths, length))


def _best_fit(
    length: int, count: int, ranges: list[_SequenceRange], capacity: int
) -> Iterator[Placement]:
    """Place `count` pieces into the sorted `ranges` by best fit.

    A best-fit sequence remains the best fit for as long as it has room for another piece.
    """
    while count:
        best = ranges.pop(bisect_left(ranges, (length,)))
        per_sequence = min(best.gap // length, count)
        num_sequences = min(best.count, count // per_sequence)
        yield Placement(
            length,
            num_sequences * per_sequence,
            best.first,
            per_sequence,
            capacity - best.gap,
        )
        count -= num_sequences * per_sequence
        insort(
            ranges,
            _SequenceRange(best.gap - per_sequence * length, best.first, num_sequences),
        )
        if num_sequences < best.count:
            insort(
                ranges,
                _SequenceRange(
                    best.gap, best.first + num_sequences, best.count - num_sequences
                ),
            )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset`, contiguous from 0.

    Existing columns with these two names are replaced; all others are preserved. Duplicate rows
    are placed separately. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(to_json(struct("*")))
    checkpointed = checkpoint_to_parquet(
        pieces.select("length", row_hash.alias("lot"), struct("*").alias("row"))
    )
    length_counts = dict(
        checkpointed.groupBy("length").count().limit(capacity + 1).collect()
    )
    if any(length is None or not 1 <= length <= capacity for length in length_counts):
        raise ValueError(f"Pieces must have a length from 1 to {capacity}.")

    num_blocks = lit(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbered = with_preceding_aggregates(
        checkpointed,
        ["length"],
        ["lot"],
        {"number": (F.sum, lit(1))},
        block=pmod("lot", num_blocks),
    )
    placement = _place(
        plan_packing(length_counts, capacity), coalesce("number", lit(0))
    )
    return numbered.select("row", placement.alias("place")).select("row.*", "place.*")


def _place(plan: list[Placement], piece_idx: Column) -> Column:
    """Return `(sequence_id, offset)` for the piece at `piece_idx` among those of its length."""
    table = np.array(sorted(plan), dtype=np.int64).reshape(-1, len(Placement._fields))
    lengths, counts, first_sequence, per_sequence, offset = table.T
    entry_starts = np.cumsum(counts) - counts

    def lookup_placement(length: pa.Array, piece_idx: pa.Array) -> pa.Array:
        global_idx = (
            entry_starts[np.searchsorted(lengths, length.to_numpy())]
            + piece_idx.to_numpy()
        )
        entry = np.searchsorted(entry_starts, global_idx, side="right") - 1
        sequence_idx, slot = np.divmod(
            global_idx - entry_starts[entry], per_sequence[entry]
        )
        columns = [
            first_sequence[entry] + sequence_idx,
            offset[entry] + slot * lengths[entry],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return_type = "sequence_id bigint, offset bigint"
    return arrow_udf(lookup_placement, return_type)("length", piece_idx)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and the `offsets` where attention resets."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )
