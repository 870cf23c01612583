"""Parse raw market API responses ("pulls") into snapshot times, validation errors and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, posexplode, when

from bookwatch.functions.clock import parse_http_date
from bookwatch.functions.strict_json import with_json_object
from bookwatch.operators.dedup import first_wins
from bookwatch.operators.ordered import top_per_group
from bookwatch.operators.skew import lookup_join
from bookwatch.sources.inputs import LISTING_COLUMNS, LISTING_KEY
from bookwatch.sources.scratch import checkpoint

INITIAL_PULLS_TO_PARSE = 3

BODY_FIELDS = (
    "auctions: array<struct<"
    "id: bigint, item: struct<id: bigint>, quantity: bigint, unit_price: bigint>>"
)
ENTRY_COLUMNS = (
    "entry.id as auction_id",
    "entry.item.id as item_id",
    "entry.quantity",
    "entry.unit_price",
)


def with_snapshot_time(pulls: DataFrame) -> DataFrame:
    """Add `snapshot_timestamp` and its `time_source`: 'header', 'request' or 'invalid'.

    Polls drift against the source's refreshes, so the Last-Modified header decides. The request
    time only stands in when there is no header; an unreadable header gives no time at all.
    """
    is_header_missing = expr("coalesce(last_modified, '') = ''")
    header_time = parse_http_date(col("last_modified"))
    timestamped_pulls = pulls.withColumn(
        "snapshot_timestamp",
        when(is_header_missing, col("fetched_at")).otherwise(header_time),
    )
    header_source = expr("if(snapshot_timestamp is null, 'invalid', 'header')")
    return timestamped_pulls.withColumn(
        "time_source", when(is_header_missing, "request").otherwise(header_source)
    )


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Parse and validate every pull without raising on malformed input.

    Adds the snapshot time, `readable` (the body parses as an order book), `auctions`,
    `bad_listings` (the number of entries missing an id or item) and `reason` (the first validation
    error that prevents loading, or null if the pull is usable).
    """
    success_body = expr("if(http_status = 200, body, null)")
    books = with_json_object(
        with_snapshot_time(pulls), success_body, BODY_FIELDS, "book"
    )
    reason = """
        case when http_status is null then 'no_response'
             when http_status != 200 then 'http_error'
             when snapshot_timestamp is null then 'bad_header'
             when not readable then 'bad_body'
             when bad_listings > 0 then 'missing_field' end"""
    return books.selectExpr(
        "* except (book)",
        "book is not null as readable",
        "book.auctions",
        "bigint(array_size(filter(book.auctions, a -> a.id is null or a.item.id is null)))"
        " as bad_listings",
    ).withColumn("reason", expr(reason))


def filter_usable_pulls(parsed_pulls: DataFrame) -> DataFrame:
    """Return the pulls that passed validation. One invalid listing rejects the entire pull."""
    return parsed_pulls.filter("reason is null")


def get_latest_usable_pulls(pulls: DataFrame) -> DataFrame:
    """Return each collector's latest usable pull, parsed. Snapshot time ties go to the highest id.

    Parsing is expensive, so only each collector's most recent pulls are parsed first. Older pulls
    are parsed only if none of those is usable.
    """
    collector_key = ["collector_id"]
    newest_first = [desc("snapshot_timestamp"), desc("pull_id")]

    def get_latest_usable(candidates: DataFrame) -> DataFrame:
        usable_pulls = filter_usable_pulls(parse_pulls(candidates)).drop("body")
        return top_per_group(usable_pulls, collector_key, newest_first, 1)

    headers = with_snapshot_time(pulls.filter("http_status = 200").drop("body"))
    recent_ids = top_per_group(
        headers, collector_key, newest_first, INITIAL_PULLS_TO_PARSE
    ).select("pull_id")
    latest_pulls = checkpoint(
        get_latest_usable(lookup_join(pulls, recent_ids, ["pull_id"], "left_semi"))
    )
    fallback_pulls = lookup_join(
        pulls, latest_pulls.select(*collector_key), collector_key, "left_anti"
    )
    return latest_pulls.unionByName(get_latest_usable(fallback_pulls))


def market_listings(parsed_pulls: DataFrame) -> DataFrame:
    """Explode usable pulls into one row per entry with a 1-based `position`, keeping duplicates."""
    entries = filter_usable_pulls(parsed_pulls).select(
        "pull_id", "snapshot_timestamp", posexplode("auctions").alias("index", "entry")
    )
    return entries.selectExpr(
        "pull_id", "index + 1 as position", "snapshot_timestamp", *ENTRY_COLUMNS
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate `market_listings` per snapshot, keeping the first row by pull id and position."""
    return first_wins(listings, LISTING_KEY, ["pull_id", "position"]).select(
        *LISTING_COLUMNS
    )
