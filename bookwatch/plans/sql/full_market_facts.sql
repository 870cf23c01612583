-- uses: pull_entries
with winners as (
    from pull_entries
    qualify row_number() over (
        partition by snapshot_timestamp, auction_id order by pull_id, position) = 1
),
judged as (
    select *, quantile_cont(unit_price::double, 0.25) over book as q1,
        quantile_cont(unit_price::double, 0.75) over book as q3
    from winners
    where snapshot_timestamp >= timestamptz '2026-07-14 00:03:11+00'
    window book as (partition by item_id, snapshot_timestamp)
)
select item_id, snapshot_timestamp, (min(unit_price) * 0.0001)::decimal(20, 4) as min_price_gold,
    sum(quantity)::bigint as total_quantity, count(*) as listing_count,
    item_id in (from basket) as in_basket
from judged
where unit_price between greatest(q1 - 1.5 * (q3 - q1), q1 / 10) and q3 + 1.5 * (q3 - q1)
group by item_id, snapshot_timestamp
