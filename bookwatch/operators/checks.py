"""Data quality checks that validate a table against its declared constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from bookwatch.functions.columns import explode_matching_labels
from bookwatch.functions.stats import total
from bookwatch.operators.skew import hash_bucket, apply_by_group_size, lookup_join


def pass_or_fail(failures_col: str) -> Column:
    """Return 'pass' if the count in `failures_col` is 0, otherwise 'fail'."""
    return when(col(failures_col) == 0, "pass").otherwise("fail")


def count_copies(rows: DataFrame, key: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Group by a nearly unique `key` and return the row count as `copies`, plus `extra_aggs`.

    Map-side aggregation saves nothing on such keys and holds a whole file's keys in memory, so
    rows are repartitioned evenly first. Only buckets with a hot key are aggregated map-side.
    """

    def aggregate_buckets(df: DataFrame, _: bool) -> DataFrame:
        return df.groupBy("_bucket", *key).agg(count("*").alias("copies"), *extra_aggs)

    bucketed_df = rows.withColumn("_bucket", hash_bucket(key))
    return apply_by_group_size(bucketed_df, ["_bucket"], aggregate_buckets).drop(
        "_bucket"
    )


@dataclass(frozen=True)
class Constraints:
    """Not-null constraints, and a uniqueness constraint on `key` that is reported as `key_test`."""

    not_null: Sequence[str]
    key: Sequence[str]
    key_test: str

    def report(self, rows: DataFrame) -> DataFrame:
        """Return `test_name, rows_tested, failures, status` per test, from a single aggregation.

        Not-null tests count failing rows. The uniqueness test counts duplicated keys.
        """
        null_tests = self._null_tests()
        flags_df = rows.select(
            *self.key, *[is_null.alias(test) for test, is_null in null_tests.items()]
        )
        per_key_df = count_copies(
            flags_df, self.key, *[count_if(test).alias(test) for test in null_tests]
        )
        totals_df = per_key_df.agg(
            total("copies").alias("rows_tested"),
            *[total(test).alias(test) for test in null_tests],
            count_if(col("copies") > 1).alias(self.key_test),
        )
        return totals_df.unpivot("rows_tested", None, "test_name", "failures").select(
            "test_name",
            "rows_tested",
            "failures",
            pass_or_fail("failures").alias("status"),
        )

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        """Return each failing row once per failed test, tagged with `test_name`."""
        # Wrapping the key in a struct makes the join null-safe, matching the grouping in `report`.
        keyed_df = rows.withColumn("_key", struct(*self.key))
        duplicates_df = (
            keyed_df.groupBy("_key")
            .agg(count("*").alias("_copies"))
            .filter("_copies > 1")
        )
        tests = {**self._null_tests(), self.key_test: col("_copies").isNotNull()}
        return lookup_join(keyed_df, duplicates_df, ["_key"], "left").select(
            explode_matching_labels(tests).alias("test_name"), *rows.columns
        )

    def _null_tests(self) -> dict[str, Column]:
        return {f"not_null_{column}": col(column).isNull() for column in self.not_null}
