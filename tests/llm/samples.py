"""Synthetic documents for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookwatch.llm.corpus import SCHEMAS
from tests.market import create_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vel", "no", "di", "por", "e", "an")


def word(rng: Random, syllables: Iterable[str] = SYLLABLES) -> str:
    return "".join(rng.choices(list(syllables), k=rng.randint(1, 3)))


def generate_prose(
    rng: Random, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    """Generate random words arranged in sentences and paragraphs."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    return (
        "".join(word(rng, syllables) + sep for sep in separators)
        .rstrip(" ,.\n")
        .capitalize()
        + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !",
    "\N{HERB} É\N{NO-BREAK SPACE}é \x00 ΟΔΟΣ İ 日本語",
    "a" * 20_000,
    generate_prose(Random(0), 30_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    """Build a `documents` DataFrame from `texts`. Every third row has a null language and source."""
    rows = [
        (
            n,
            text,
            [None, "en", "en"][n % 3],
            [None, "web", "books"][n % 3],
            text and len(text) or 0,
        )
        for n, text in enumerate(texts, first_id)
    ]
    return create_df(spark, SCHEMAS["documents"], rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("theirs") for name in names})


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return dict(df.select(key, column).collect())
