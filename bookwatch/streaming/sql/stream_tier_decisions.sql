-- uses: pair_prices
select name, count(*) as snapshots,
    min(snapshot_timestamp) filter (confirms) as first_confirmed_at,
    max(snapshot_timestamp) filter (confirms) as last_confirmed_at,
    arg_max(dearer_id, snapshot_timestamp) filter (confirms) as gold_id
from (
    select *, count(dearer_id) over run = 12 and min(dearer_id) over run = max(dearer_id) over run
        as confirms
    from pair_prices
    where is_recent
    window run as (partition by name order by snapshot_timestamp rows 11 preceding)
)
group by name
