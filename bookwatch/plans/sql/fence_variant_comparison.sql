-- A price is at most the 99th percentile if no more than 0.99 * (n - 1) prices are lower.
-- uses: judged_listings
with verdicts as (
    select item_id, unit_price, 'p99' as variant,
        100 * (rank() over (book order by unit_price) - 1) <= 99 * (count(*) over book - 1) as ok
    from judged_listings
    window book as (partition by item_id, snapshot_timestamp)
    union all
    select item_id, unit_price, 'upper_only', unit_price <= high from judged_listings
    union all
    select item_id, unit_price, 'zero_floor', unit_price between greatest(low, 0) and high
    from judged_listings
    union all
    select item_id, unit_price, 'relative_floor', kept from judged_listings
)
select item_id, variant,
    count(*) filter (ok) as kept_rows, count(*) filter (not ok) as dropped_rows,
    (min(unit_price) filter (ok) * 0.0001)::decimal(20, 4) as min_price_gold,
    (max(unit_price) filter (ok) * 0.0001)::decimal(20, 4) as max_price_gold
from verdicts
group by all
