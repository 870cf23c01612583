-- uses: ingest_snapshots, single_names
with judged as (
    select *, quantile_cont(unit_price::double, 0.25) over book as q1,
        quantile_cont(unit_price::double, 0.75) over book as q3
    from (from raw_listings union all by name from ingest_snapshots)
    where snapshot_timestamp >= timestamptz '2026-07-14 00:03:11+00'
    window book as (partition by item_id, snapshot_timestamp)
)
select item_id, item_name, snapshot_timestamp,
    (min(unit_price) * 0.0001)::decimal(20, 4) as min_price_gold,
    sum(quantity)::bigint as total_quantity, count(distinct auction_id) as listing_count,
    round((stddev_samp(unit_price) / 10000)::decimal(38, 13), 4)::double as price_stddev,
    round((stddev_samp(unit_price) / nullif(min(unit_price), 0))::decimal(38, 13), 4)::double
        as price_cv
from judged
left join single_names using (item_id)
where unit_price between greatest(q1 - 1.5 * (q3 - q1), q1 / 10) and q3 + 1.5 * (q3 - q1)
group by all
