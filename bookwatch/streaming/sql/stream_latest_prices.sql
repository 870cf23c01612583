-- uses: judged_listings
select item_id, snapshot_timestamp,
    (min(unit_price) filter (kept) * 0.0001)::decimal(20, 4) as min_price_gold,
    (sum(quantity) filter (kept))::bigint as total_quantity,
    count(*) filter (kept) as listing_count, count(*) filter (not kept) as dropped_count
from judged_listings
group by item_id, snapshot_timestamp
qualify snapshot_timestamp = max(snapshot_timestamp) over (partition by item_id)
