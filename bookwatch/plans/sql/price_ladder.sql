-- uses: judged_listings
select item_id, snapshot_timestamp, (row_number() over up)::int as rung, price_gold,
    listing_count, quantity, (sum(quantity) over up)::bigint as cumulative_quantity,
    (price_gold - lag(price_gold) over up)::decimal(20, 4) as step_gold
from (
    select item_id, snapshot_timestamp, (unit_price * 0.0001)::decimal(20, 4) as price_gold,
        count(*) as listing_count, sum(coalesce(quantity, 0))::bigint as quantity
    from judged_listings
    where kept
    group by all
)
window up as (partition by item_id, snapshot_timestamp order by price_gold)
