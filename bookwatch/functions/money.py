"""Currency conversion from integer copper to gold for reporting (10,000 copper = 1 gold).

Plans compare, subtract and aggregate prices in copper and convert last, because 64-bit integers
are exact and far cheaper than wide decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from bookwatch.functions.columns import as_column

COPPER_PER_GOLD = 10_000


def to_gold(copper: Column | str) -> Column:
    """Convert integer copper to gold as an exact decimal(20,4)."""
    return (as_column(copper) * lit(Decimal(1) / COPPER_PER_GOLD)).cast("decimal(20,4)")


def to_gold_double(copper: Column | str) -> Column:
    """Convert a copper price statistic, such as a mean or a bound, to gold as a double."""
    return as_column(copper).cast("double") / COPPER_PER_GOLD


def format_gold(gold: Column | str) -> Column:
    """Format gold to two decimals, rounding half away from zero, or as 'no data' if null."""
    return coalesce(F.round(gold, 2).cast("string"), lit("no data"))
