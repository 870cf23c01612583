-- uses: load_listing_batches, books
with added as (from load_listing_batches where outcome = 'added' and unit_price is not null),
judged as (
    select *, quantile_cont(unit_price::double, 0.25) over book as q1,
        quantile_cont(unit_price::double, 0.75) over book as q3
    from (from raw_listings union all by name from added)
    where snapshot_timestamp >= timestamptz '2026-07-14 00:03:11+00'
    window book as (partition by item_id, snapshot_timestamp)
),
rebuilt as (
    select item_id, snapshot_timestamp,
        (min(unit_price) * 0.0001)::decimal(20, 4) as min_price_gold,
        sum(quantity)::bigint as total_quantity, count(distinct auction_id) as listing_count
    from judged
    where unit_price between greatest(q1 - 1.5 * (q3 - q1), q1 / 10) and q3 + 1.5 * (q3 - q1)
    group by all
)
select r.*,
    case when listings is null then 'inserted'
        when gold = min_price_gold and listings = listing_count
            and supply is not distinct from total_quantity then 'unchanged'
        else 'updated' end as action
from rebuilt r
left join books using (item_id, snapshot_timestamp)
semi join added using (item_id, snapshot_timestamp)
