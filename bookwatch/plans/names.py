"""Resolve item names to item ids.

Names are compared after Unicode lower-casing. When several items match, the highest id is used,
because old items that are no longer traded often share a name with new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    trim,
)

from bookwatch.operators.ordered import top_per_group
from bookwatch.operators.skew import lookup_join
from bookwatch.operators.text_joins import containment_join, edit_distance_join
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs
from bookwatch.sources.scratch import checkpoint

PAGE_SIZE = 50
MAX_CANDIDATES = 5
MAX_EDITS = 2

_CANDIDATES_SQL = f"if(status = 'UNSURE', slice(page, 1, {MAX_CANDIDATES}), array())"


def resolve_searches(searches: DataFrame) -> DataFrame:
    """Classify each search as 'MATCH', 'UNSURE', 'MISS' or 'ERROR' from its result page."""
    # Negate the position so that the descending sort keeps equal ids in their original order.
    page = """sort_array(filter(
        transform(results, (hit, place) -> named_struct(
            'id', hit.data.id, 'place', -place, 'name', hit.data.name.en_us)),
        hit -> hit.id is not null), false)"""
    best_match = (
        "get(filter(page, hit -> lower(hit.name) = lower(searched_name)), 0).id"
    )
    status = """
        case when page is null then 'ERROR'
             when item_id is not null then 'MATCH'
             when size(page) > 0 then 'UNSURE'
             else 'MISS' end"""
    return (
        searches.withColumn("page", expr(page))
        .withColumn("item_id", expr(best_match))
        .withColumn("status", expr(status))
        .withColumn("shown", expr(_CANDIDATES_SQL))
        .selectExpr(
            "search_id",
            "searched_name",
            "searched_at",
            "status",
            "item_id",
            "shown.id as candidate_ids",
            "shown.name as candidate_names",
        )
    )


def get_matched_names(resolved: DataFrame) -> DataFrame:
    """Return each matched id with the search term from its most recent match."""
    latest_name = max_by("searched_name", struct("searched_at", "search_id"))
    return (
        resolved.filter("status = 'MATCH'")
        .groupBy("item_id")
        .agg(latest_name.alias("item_name"))
    )


def merge_names(names: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates` into `names`, both unique by id, without overwriting non-null names."""
    merged = names.withColumn("known", lit(True)).join(
        updates.withColumnRenamed("item_name", "offer"), "item_id", "full"
    )
    return merged.selectExpr(
        "item_id",
        "coalesce(item_name, offer) as item_name",
        """case when known is null then 'inserted'
                when item_name is null and offer is not null then 'filled'
                else 'kept' end as action""",
    )


def _distinct_texts(df: DataFrame) -> DataFrame:
    return df.select("text").filter("text != ''").distinct()


def _with_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    right_items = items.withColumnRenamed("text", "right_text")
    return lookup_join(pairs, right_items, ["right_text"], "inner")


def search_catalog(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each search term in the catalogue, emulating the source's search.

    A hit's name contains the term or is contained in it. A page holds the `PAGE_SIZE` highest ids.
    """
    terms = searches.select(
        "searched_name", lower("searched_name").alias("text")
    ).distinct()
    items = catalog.select("item_id", lower("name.en_us").alias("text"))
    newest_first = [desc("item_id")]
    # Prune before joining: at most PAGE_SIZE items with the same name can appear on a page.
    top_items = top_per_group(items, ["text"], newest_first, PAGE_SIZE)

    names = (
        items.filter("text != ''")
        .groupBy("text")
        .agg(F.max("item_id").alias("priority"))
    )
    pairs = containment_join(_distinct_texts(terms), names, enough=PAGE_SIZE)
    hits = _with_items(pairs, top_items)
    pages = (
        top_per_group(hits, ["left_text"], newest_first, PAGE_SIZE)
        .groupBy(col("left_text").alias("text"))
        .agg(
            expr("max(if(left_text = right_text, item_id, null))").alias("item_id"),
            sort_array(collect_list("item_id"), asc=False).alias("page"),
        )
    )
    status = "if(page is null, 'MISS', if(item_id is null, 'UNSURE', 'MATCH'))"
    results = lookup_join(terms, pages, ["text"], "left").withColumn(
        "status", expr(status)
    )
    return results.selectExpr(
        "searched_name",
        "status",
        "item_id",
        "coalesce(array_size(page), 0) as page_size",
        f"{_CANDIDATES_SQL} as candidate_ids",
    )


def suggest_spellings(
    searches: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the closest item within `max_edits`, if any, for each term with no exact match."""
    newest_item = F.max(struct("item_id", col("name.en_us").alias("item_name")))
    items = checkpoint(
        catalog.groupBy(lower(trim("name.en_us")).alias("text"))
        .agg(newest_item.alias("item"))
        .filter("text != ''")
        .select("text", "item.*")
    )
    normalized = searches.select(
        "searched_name", lower(trim("searched_name")).alias("text")
    )
    terms = normalized.filter("text != ''").distinct()
    unmatched = checkpoint(
        lookup_join(terms, items.select("text"), ["text"], "left_anti")
    )

    fuzzy_matches = edit_distance_join(
        _distinct_texts(unmatched), items.select("text"), max_edits
    )
    candidates = _with_items(fuzzy_matches, items)
    best_match = expr(
        "max_by(struct(item_id, item_name, distance), struct(-distance, item_id))"
    )
    suggestions = candidates.groupBy(col("left_text").alias("text")).agg(
        best_match.alias("best")
    )
    return lookup_join(
        unmatched, suggestions.select("text", "best.*"), ["text"], "left"
    ).drop("text")


@query
def catalog_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve search terms to ids using the full catalogue, since the remote search misses some."""
    inputs = Inputs(spark, folder)
    return search_catalog(inputs["name_searches"], inputs["item_catalog"])


@query
def suggest_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely item for each misspelt name."""
    inputs = Inputs(spark, folder)
    return suggest_spellings(inputs["name_searches"], inputs["item_catalog"])
