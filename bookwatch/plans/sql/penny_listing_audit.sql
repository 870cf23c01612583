-- uses: judged_listings
select item_id, snapshot_timestamp, count(*) filter (10 * unit_price::double < q1) as penny_count,
    (min(unit_price) * 0.0001)::decimal(20, 4) as lowest_gold,
    case when min(unit_price) > 0 then q1 / min(unit_price) end as times_below,
    (min(unit_price) filter (kept) * 0.0001)::decimal(20, 4) as kept_min_gold
from judged_listings
group by item_id, snapshot_timestamp, q1
having penny_count > 0
