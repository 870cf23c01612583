"""Skew-aware join and repartitioning operators.

Strategies are chosen from row counts and measured data sizes, never from file sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bookwatch.session import max_broadcast_bytes, max_group_rows, task_rows
from bookwatch.sources.scratch import checkpoint

MAX_SALTED_KEYS = 100_000
"""Maximum number of hot keys to salt, largest first. Any other key has under 1/100,000 of the rows."""

MAX_SALTS = 10_000

_BYTES_PER_FIELD = 16
_NUM_BUCKETS = 65_536


@dataclass(frozen=True)
class MaterializedLookup:
    """A materialized DataFrame with its row count and estimated size, reusable across joins."""

    rows: DataFrame
    count: int
    size_in_memory: int

    @classmethod
    def of(cls, df: DataFrame) -> MaterializedLookup:
        """Checkpoint `df` and compute its row count and estimated size."""
        return cls.of_stored(checkpoint(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> MaterializedLookup:
        """Compute the row count and estimated size of a DataFrame that is cheap to re-read."""
        size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
        for name, dtype in df.dtypes:
            if dtype in ("string", "binary"):
                size_exprs.append(f"coalesce(octet_length({name}), 0)")
            elif dtype.startswith(("array", "map", "struct")):
                # Every nested field takes at least two characters of JSON.
                size_exprs.append(
                    f"coalesce(length(to_json({name})), 0L) * {_BYTES_PER_FIELD // 2}"
                )
        ((row_count, size_bytes),) = df.selectExpr(
            "count(*)", f"sum({' + '.join(size_exprs)})"
        ).collect()
        return cls(df, row_count, size_bytes or 0)

    def renamed(self, *names: str) -> MaterializedLookup:
        """Return a copy of the lookup with its columns renamed to `names`."""
        return replace(self, rows=self.rows.toDF(*names))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedLookup,
    join_keys: Sequence[str],
    how: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` that has few rows per key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. The lookup is materialized once and
    broadcast if it is small enough; otherwise hot keys are salted. Spark's built-in skew join
    optimization isn't enough here: it doesn't apply when the lookup is the direct output of an
    aggregation on the join key, as most are.

    Hot keys are detected by counting rows. If `df` is expensive, pass `keys_df` to count instead.
    """
    if not isinstance(lookup, MaterializedLookup):
        lookup = MaterializedLookup.of(lookup)
    if lookup.size_in_memory <= max_broadcast_bytes(df.sparkSession):
        return df.join(broadcast(lookup.rows), list(join_keys), how)
    return salted_join(df, lookup.rows, join_keys, how, keys_df)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `left` in proportion to its row count.

    Only the rows of `right` that have a hot key are replicated. The salt is a hash of a row's
    scalar columns rather than a random number, so partitioning is deterministic on task retries.
    """
    skewed_keys = _find_oversized_groups(
        left if keys_df is None else keys_df,
        join_keys,
        max_group_rows(left.sparkSession),
    )
    return _join_with_salts(left, right, list(join_keys), how, skewed_keys)


def many_to_many_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that are frequent on both sides, salting each by its output row count."""
    sides = [
        side.select(*join_keys, lit(side is left).alias("_own"))
        for side in (left, right)
    ]
    pair_count = expr("double(count_if(_own)) * count_if(not _own) as _rows")
    key_counts = sides[0].union(sides[1]).groupBy(*join_keys).agg(pair_count)
    skewed_keys = key_counts.filter(col("_rows") > max_group_rows(left.sparkSession))
    return _join_with_salts(left, right, list(join_keys), "inner", skewed_keys)


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    how: str,
    skewed_keys: DataFrame,
) -> DataFrame:
    required_salts = least(
        F.ceil(col("_rows") / max_group_rows(left.sparkSession)), lit(MAX_SALTS)
    )
    top_keys = skewed_keys.orderBy(desc("_rows")).limit(MAX_SALTED_KEYS)
    hot_keys = broadcast(
        checkpoint(top_keys.select(*join_keys, required_salts.alias("_salts")))
    )

    num_salts = coalesce("_salts", lit(1))
    scalar_cols = [
        name for name, dtype in left.dtypes if "<" not in dtype and dtype != "variant"
    ]
    row_salt = when(
        num_salts > 1, pmod(xxhash64(*join_keys, *scalar_cols), num_salts)
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_left = (
        left.join(hot_keys, join_keys, "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    salted_right = (
        right.join(hot_keys, join_keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_left.join(
        salted_right.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def unique_key_join(
    df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join with partitions scaled to the size of `stored_df`, which should be cheap to count."""
    spark = stored_df.sparkSession
    if (num_partitions := _get_num_partitions(spark, stored_df.count())) > 1:
        # `df` isn't counted, so use at least the session's configured shuffle partitions.
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        df = df.repartition(num_partitions, *join_keys)
        stored_df = stored_df.repartition(num_partitions, *join_keys)
    # Keys compress so well that Spark would broadcast millions of them without the merge hint.
    return df.join(stored_df.hint("merge"), list(join_keys), how)


def apply_by_group_size(
    df: DataFrame,
    key_cols: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform(groups, oversized)` separately to groups that fit one task and those that don't.

    `key_cols` must be non-null. Group sizes come from a count that reads only the key columns and
    is partially aggregated before the shuffle. This lets regular groups use a cheap plan, with
    each group in a single task, that would otherwise be unsafe. The count also sets the number
    of partitions, so that memory per task doesn't grow with the table.

    Hash buckets are counted first: if no bucket exceeds the limit, no group does.
    """
    max_rows = max_group_rows(df.sparkSession)
    bucket_counts = df.groupBy(hash_bucket(key_cols)).count()
    row_count, max_bucket_rows = (
        size or 0 for size in bucket_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if (
        max_bucket_rows <= max_rows
        or (
            oversized := checkpoint(_find_oversized_groups(df, key_cols, max_rows))
        ).isEmpty()
    ):
        return transform(repartition_by_row_count(df, key_cols, row_count), False)
    flagged = lookup_join(df, MaterializedLookup.of_stored(oversized), key_cols, "left")
    regular = transform(
        repartition_by_row_count(
            flagged.filter("_rows is null").drop("_rows"), key_cols, row_count
        ),
        False,
    )
    return regular.unionByName(
        transform(flagged.filter("_rows is not null").drop("_rows"), True)
    )


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by `key_cols` before expensive per-row work, without AQE coalescing small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def hash_bucket(key_cols: Sequence[str]) -> Column:
    """Hash `key_cols` into a fixed number of buckets. Equal keys share a bucket, even with nulls."""
    return pmod(xxhash64(*key_cols), lit(_NUM_BUCKETS))


def repartition_by_row_count(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `key_cols` into partitions of up to about `task_rows` rows, an equal number per core.

    By default, Spark sizes partitions by compressed bytes, but narrow rows take many times as
    much memory once they are sorted or hashed.
    """
    num_partitions = _get_num_partitions(df.sparkSession, row_count)
    return df.repartition(num_partitions, *key_cols) if num_partitions > 1 else df


def _get_num_partitions(spark: SparkSession, row_count: int) -> int:
    num_tasks = ceil(row_count / task_rows(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return ceil(num_tasks / num_cores) * num_cores if num_tasks > 1 else 1


def _find_oversized_groups(
    df: DataFrame, key_cols: Sequence[str], max_rows: int
) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("_rows"))
        .filter(col("_rows") > max_rows)
    )
