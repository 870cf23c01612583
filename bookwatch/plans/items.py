"""Item details, liveness, tier pairs and families of linked items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    struct,
    when,
)

from bookwatch.functions.strict_json import is_string_or_null, with_json_object
from bookwatch.operators.components import connected_components
from bookwatch.operators.ordered import top_per_group
from bookwatch.operators.skew import lookup_join
from bookwatch.plans.staging import filter_since
from bookwatch.plans.tiers import get_pair_ids
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs
from bookwatch.sources.scratch import checkpoint_to_parquet

DETAIL_FIELDS = "id: bigint, name: variant, quality: struct<type: variant, name: variant>, level: int"
_TEXT_FIELDS = ("name", "quality.type", "quality.name")


def _latest_probe_value(value: Column | str) -> Column:
    return max_by(value, struct("fetched_at", "probe_id"))


def get_latest_details(probes: DataFrame) -> DataFrame:
    """Return each item's details from its latest probe. Only that probe's body is parsed."""
    items = probes.groupBy("item_id").agg(
        _latest_probe_value(struct("http_status", "body")).alias("probe"),
        count("*").alias("probe_count"),
    )
    body = expr("if(probe.http_status = 200, probe.body, null)")
    is_valid = isnotnull("detail")
    for field in _TEXT_FIELDS:
        is_valid &= is_string_or_null(col(f"detail.{field}"))
    return (
        with_json_object(items, body, DETAIL_FIELDS, "detail")
        .withColumn("detail", when(is_valid, col("detail")))
        .selectExpr(
            "item_id",
            """case when detail is not null then 'OK'
                    when probe.http_status = 404 then 'NOT_FOUND'
                    else 'ERROR' end as status""",
            "probe.http_status",
            "string(detail.name) as item_name",
            "string(detail.quality.type) as quality_type",
            "detail.level",
            "probe_count",
        )
    )


def classify_ids(
    ids: DataFrame, probes: DataFrame, catalog: DataFrame, listings: DataFrame
) -> DataFrame:
    """Classify each id as 'dead', 'traded', 'quiet' or 'unknown', ignoring failed requests."""
    conclusive_probes = probes.filter("http_status in (200, 404)")
    statuses = conclusive_probes.groupBy("item_id").agg(
        _latest_probe_value("http_status").alias("verdict")
    )
    last_listed = listings.groupBy("item_id").agg(
        F.max("snapshot_timestamp").alias("last_listed")
    )
    return (
        ids.distinct()
        .join(statuses, "item_id", "left")
        .join(last_listed, "item_id", "left")
        .join(catalog.withColumn("catalogued", lit(True)), "item_id", "left")
        .selectExpr(
            "item_id",
            """case when verdict = 404 then 'dead'
                    when last_listed is not null then 'traded'
                    when verdict = 200 or catalogued then 'quiet'
                    else 'unknown' end as status""",
            "last_listed",
            "name.en_us as item_name",
            "quality.type as quality_type",
            "level",
        )
    )


def _normalize_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("item_id", nullif(lower("name.en_us"), lit("")).alias("name"))


def propose_pairs(
    catalog: DataFrame, pairs: DataFrame, listings: DataFrame
) -> DataFrame:
    """Pair the two highest ids of each shared name, flag known pairs and count the listed ids."""
    named_items = _normalize_names(catalog).filter("name is not null")
    shared_names = (
        named_items.groupBy("name")
        .agg(count("*").alias("id_count"))
        .filter("id_count >= 2")
    )
    listed_ids = listings.select("item_id").distinct().withColumn("listed", lit(True))
    candidates = (
        top_per_group(named_items, ["name"], [desc("item_id")], 2)
        .join(shared_names, "name")
        .join(listed_ids, "item_id", "left")
        .groupBy("name", "id_count")
        .agg(
            F.min("item_id").alias("low_id"),
            F.max("item_id").alias("high_id"),
            count("listed").cast("int").alias("listed_ids"),
        )
    )
    known_pairs = pairs.selectExpr(
        "least(low_id, high_id) as low_id",
        "greatest(low_id, high_id) as high_id",
        "true as known",
    )
    return candidates.join(
        known_pairs.distinct(), ["low_id", "high_id"], "left"
    ).selectExpr(
        "name",
        "low_id",
        "high_id",
        "id_count",
        "known is not null as known",
        "listed_ids",
    )


def cluster_linked_items(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each item with the lowest id, highest id and size of its connected component.

    Items that share a name are first collapsed into one node, identified by their lowest id.
    Very common names therefore add no edges, and only pairs across names need to be traversed.
    """
    names = _normalize_names(catalog)
    name_nodes = names.groupBy("name").agg(F.min("item_id").alias("node"))
    items = checkpoint_to_parquet(
        lookup_join(names, name_nodes, ["name"], "left")
        .unionByName(get_pair_ids(pairs), allowMissingColumns=True)
        .groupBy("item_id")
        .agg(coalesce(F.min("node"), "item_id").alias("node"))
    )

    low_nodes = items.selectExpr("item_id as low_id", "node")
    high_nodes = items.selectExpr("item_id as high_id", "node as neighbour")
    edges = lookup_join(
        lookup_join(pairs, low_nodes, ["low_id"], "inner"),
        high_nodes,
        ["high_id"],
        "inner",
    )
    components = connected_components(edges.select("node", "neighbour"))

    members = lookup_join(items, components, ["node"], "left").select(
        "item_id", coalesce("component", "node").alias("component")
    )
    families = members.groupBy("component").agg(
        F.min("item_id").alias("family_id"),
        F.max("item_id").alias("newest_id"),
        count("*").alias("family_size"),
    )
    return lookup_join(members, families, ["component"], "inner").drop("component")


@query
def inspect_item_details(spark: SparkSession, folder: str) -> DataFrame:
    """Report the name, quality and level of each probed id, or why they are unavailable."""
    return get_latest_details(Inputs(spark, folder)["item_probes"])


@query
def item_liveness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which basket and tier pair ids are still traded and which no longer exist."""
    inputs = Inputs(spark, folder)
    ids = inputs["basket"].unionByName(get_pair_ids(inputs["tier_pairs"]))
    listings = filter_since(inputs["raw_listings"])
    return classify_ids(ids, inputs["item_probes"], inputs["item_catalog"], listings)


@query
def discover_tier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate tier pairs in the catalogue by name, since an item's tiers share one."""
    inputs = Inputs(spark, folder)
    return propose_pairs(
        inputs["item_catalog"], inputs["tier_pairs"], inputs["raw_listings"]
    )


@query
def item_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group each item's tiers and reissues, linked transitively by shared names and tier pairs."""
    inputs = Inputs(spark, folder)
    return cluster_linked_items(inputs["item_catalog"], inputs["tier_pairs"])
