-- uses: single_names
with judged as (
    select *, quantile_cont(unit_price::double, 0.25) over book as q1,
        quantile_cont(unit_price::double, 0.75) over book as q3
    from (
        select 'before' as reading, * from raw_listings
        where loaded_at < timestamptz '2026-07-28 00:00:00+00'
        union all
        select 'after', * from raw_listings
    )
    where snapshot_timestamp >= timestamptz '2026-07-14 00:03:11+00'
    window book as (partition by reading, item_id, snapshot_timestamp)
)
select reading, item_id, item_name, count(*) as staged_rows,
    avg(unit_price / 10000) as avg_price_gold, count(distinct snapshot_timestamp) as fact_rows,
    max(snapshot_timestamp) as latest_snapshot,
    (first(unit_price order by snapshot_timestamp desc, unit_price) * 0.0001)::decimal(20, 4)
        as latest_price_gold
from judged
left join single_names using (item_id)
where unit_price between greatest(q1 - 1.5 * (q3 - q1), q1 / 10) and q3 + 1.5 * (q3 - q1)
group by reading, item_id, item_name
