-- uses: books
select count(distinct item_id) as items_tracked, count(distinct snapshot_timestamp) as snapshots,
    coalesce(sum(listings), 0)::bigint as kept_listings,
    min(snapshot_timestamp) as first_snapshot, max(snapshot_timestamp) as latest_snapshot,
    count(distinct hour_no) as captured_hours,
    captured_hours / (max(hour_no) - min(hour_no) + 1) as coverage,
    (sum(supply) filter (snapshot_timestamp = newest))::bigint as current_supply
from (select *, max(snapshot_timestamp) over (partition by item_id) as newest from books)
