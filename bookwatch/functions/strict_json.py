"""Strict JSON parsing that rejects partially valid documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from bookwatch.functions.columns import with_pushdown_barrier

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_object(
    df: DataFrame, text: Column, fields_ddl: str, output_col: str
) -> DataFrame:
    """Add `output_col`: `text` parsed as one JSON object matching `fields_ddl`, or null if invalid.

    `from_json` alone ignores trailing content and returns partial results on type mismatches.
    Parsing the text inside an envelope turns both into errors: the text is exactly one value if
    it is the only element between two sentinels. Each sentinel contains the text's own hash, so
    the input can't forge one.
    """
    digest = xxhash64(text).cast("string")
    sentinel = concat(lit('{"seal":'), digest, lit("}"))
    envelope = from_json(
        concat(
            lit('{"values":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        ),
        f"values array<struct<{fields_ddl}, seal: string>>, corrupt string",
        _STANDARD_JSON,
    )
    leading, payload, trailing = (get("_json.values", index) for index in range(3))
    is_well_formed = expr("_json.corrupt is null and size(_json.values) = 3")
    sentinels_match = (leading["seal"] == digest) & (trailing["seal"] == digest)
    value = when(is_well_formed & sentinels_match, payload.dropFields("seal"))
    parsed = df.withColumn("_json", with_pushdown_barrier(envelope))
    return parsed.withColumn(output_col, value).drop("_json")


def is_string_or_null(variant: Column) -> Column:
    """Check whether a `variant` field is a JSON string, null or missing.

    A field declared as `string` would also accept numbers and objects, coerced to JSON text.
    """
    return variant.isNull() | schema_of_variant(variant).isin("STRING", "VOID")
