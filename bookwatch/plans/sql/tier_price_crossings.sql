-- uses: pair_prices
select name, min(snapshot_timestamp) as first_snapshot, max(snapshot_timestamp) as last_snapshot,
    dearer_id, count(*) as snapshots,
    (max(abs(low_price - high_price)) * 0.0001)::decimal(20, 4) as max_gap_gold
from (
    select *, row_number() over (partition by name order by snapshot_timestamp)
        - row_number() over (partition by name, dearer_id order by snapshot_timestamp) as island
    from pair_prices
    where is_recent and dearer_id is not null
)
group by name, dearer_id, island
