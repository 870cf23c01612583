"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    struct,
    transform,
    when,
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Generate one row for each label whose condition is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return explode(array_compact(array(*labels)))


def record(fields: Mapping[str, Column | str]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Generate one row per record. All `records` must have the same fields."""
    return inline(array(*map(record, records)))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `expr` in a one-row generator so filter pushdown can't re-evaluate it."""
    return explode(array(expr))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once.

    Inside array functions, Spark would otherwise re-evaluate it at every reference.
    """
    return transform(array(expr), func)[0]
