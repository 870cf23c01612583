-- uses: judged_listings
select item_id, snapshot_timestamp, count(*) as listing_count,
    q1 / 10000 as q1_gold, q3 / 10000 as q3_gold,
    greatest(low, q1 / 10) / 10000 as lower_bound_gold, high / 10000 as upper_bound_gold,
    q1 > 10 * low as floor_applied
from judged_listings
group by item_id, snapshot_timestamp, q1, q3, low, high
