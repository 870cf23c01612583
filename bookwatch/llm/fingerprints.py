"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in SQL.

Every run of `gram` words gets a Karp-Rabin hash. Of every `window` hashes in a row the least is
kept, the rightmost if several tie, together with its position. Two texts that share a passage of
`gram + window - 1` words therefore share a hash, and the positions say where.

All of it happens within the row, so fingerprinting shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    concat,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from bookwatch.functions.columns import as_column, evaluate_once
from bookwatch.llm.corpus import normalize_text
from bookwatch.operators.skew import lookup_join

MODULUS = 2**31 - 1
BASE = 1_000_003

# Thai, Lao, kana and ideographs are written without spaces, so each character is a word.
_UNSPACED = r"\u0e00-\u0eff\u3040-\u9fff"
TOKEN = rf"[^\s{_UNSPACED}]+|[{_UNSPACED}]"

_POSITION_BITS = 32
_LAST_POSITION = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Matches of fewer than `gram` words are ignored, and those of `guarantee` are all found."""

    gram: int = 5
    window: int = 4

    @property
    def guarantee(self) -> int:
        """The length in words from which a shared passage is certain to show."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """The `array<struct<hash, position>>` of a whole text, by rising word position from 0.

        Case and the kind of white space don't matter. A text that is shorter than one gram or
        one window has one entry. A null text, like one without words, has none.
        """
        words = regexp_extract_all(lower(normalize_text(text)), lit(TOKEN), 0)
        hashes = transform(words, lambda word: pmod(xxhash64(word), lit(MODULUS)))
        grams = _reduce_sliding_windows(
            evaluate_once(hashes, self._at_least_a_gram), self.gram, _combine_hashes
        )
        # Counting positions down in the low bits makes the rightmost of equal hashes the least.
        ranked = transform(
            grams,
            lambda gram, at: shiftleft(gram, _POSITION_BITS) + (_LAST_POSITION - at),
        )
        least = _reduce_sliding_windows(
            ranked, self.window, lambda left, right, _: F.least(left, right)
        )
        return transform(_drop_consecutive_duplicates(least), _hash_and_position)

    def _at_least_a_gram(self, hashes: Column) -> Column:
        """Leading zeros, which leave a Karp-Rabin hash as it is, fill up a short text."""
        missing = when(F.size(hashes) > 0, self.gram - F.size(hashes)).otherwise(0)
        return concat(array_repeat(lit(0).cast("bigint"), missing), hashes)


def _combine_hashes(left: Column, right: Column, right_words: int) -> Column:
    """The Karp-Rabin hash of one run of words followed by another."""
    return (left * pow(BASE, right_words, MODULUS) + right) % MODULUS


def _reduce_sliding_windows(
    values: Column, width: int, join: Callable[[Column, Column, int], Column]
) -> Column:
    """Combine every `width` neighbours with `join(left, right, right_width)`, or all if fewer.

    SQL arrays can't carry a state from one element to the next. Joining runs of doubling width
    gives the values of the rolling recurrence all the same, in about log2(width) passes.
    """

    def joined(
        left: Column, right: Column, left_width: int, right_width: int
    ) -> Column:
        later = F.slice(right, left_width + 1, F.size(right))
        return zip_with(left, later, lambda a, b: join(a, b, right_width))

    def runs(singles: Column, size: int) -> Column:
        if size == 1:
            return singles
        if size % 2:
            return joined(runs(singles, size - 1), singles, size - 1, 1)
        half = size // 2
        return evaluate_once(
            runs(singles, half), lambda halves: joined(halves, halves, half, half)
        )

    def whole_runs(singles: Column) -> Column:
        return F.slice(
            runs(singles, width), 1, greatest(F.size(singles) - width + 1, lit(1))
        )

    return evaluate_once(values, whole_runs)


def _drop_consecutive_duplicates(values: Column) -> Column:
    return evaluate_once(
        values,
        lambda kept: F.filter(kept, lambda x, at: ~x.eqNullSafe(get(kept, at - 1))),
    )


def _hash_and_position(ranked: Column) -> Column:
    position = (_LAST_POSITION - ranked.bitwiseAND(_LAST_POSITION)).cast("int")
    value = shiftright(ranked, _POSITION_BITS).cast("int")
    return struct(value.alias("hash"), position.alias("position"))


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    method: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Give every row the fingerprint of its `text` as column `name`, replacing any such column."""
    return docs.withColumn(name, method.fingerprint(text))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """The Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty ones have 1."""
    left = as_column(left)["hash"]
    right = as_column(right)["hash"]
    shared = try_divide(
        F.size(array_intersect(left, right)), F.size(array_union(left, right))
    )
    return coalesce(shared, lit(1.0))


def find_matches(
    docs: DataFrame, originals: DataFrame, method: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Where `docs` share passages with `originals`, both with `doc_id` and `text`.

    One row per matching entry: `doc_id, position`, the first `original_id, original_position`
    with its hash, and the number of such `places`. These are summed up per hash before the join,
    so a passage that is everywhere gives one row per occurrence and never all pairs.
    """

    def entries(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", inline(method.fingerprint("text")))

    first = expr(
        "min(struct(doc_id as original_id, position as original_position)) as first"
    )
    known = entries(originals).groupBy("hash").agg(first, count("*").alias("places"))
    lookup = known.select("hash", "first.*", "places")
    return lookup_join(entries(docs), lookup, ["hash"], "inner").drop("hash")


def format_fingerprint(fingerprint: Column | str) -> Column:
    """A fingerprint like '1F03A9C:2,4B7E:5': each hash in hexadecimal, with its position."""
    entries = transform(
        fingerprint,
        lambda entry: concat(
            F.hex(entry["hash"]), lit(":"), entry["position"].cast("string")
        ),
    )
    return array_join(entries, ",")
