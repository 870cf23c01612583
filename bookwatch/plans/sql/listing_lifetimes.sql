-- uses: recent_listings
select item_id, auction_id, min(snapshot_timestamp) as first_seen,
    max(snapshot_timestamp) as last_seen, count(*) as snapshots_seen,
    (arg_min_null(unit_price, snapshot_timestamp) * 0.0001)::decimal(20, 4) as first_price_gold,
    arg_min_null(quantity, snapshot_timestamp) as first_quantity,
    arg_max_null(quantity, snapshot_timestamp) as last_quantity,
    last_seen = max(last_seen) over (partition by item_id) as still_listed
from recent_listings
group by item_id, auction_id
