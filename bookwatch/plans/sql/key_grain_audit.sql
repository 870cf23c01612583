select snapshot_timestamp, count(*) as row_count, count(distinct auction_id) as listing_count,
    count(distinct item_id) as item_count, max(item_rows) as max_rows_per_item,
    row_count - item_count as rows_lost_by_item_key,
    item_count >= 2 and row_count = item_count as collapsed
from (
    select *, count(*) over (partition by snapshot_timestamp, item_id) as item_rows
    from raw_listings
)
group by snapshot_timestamp
