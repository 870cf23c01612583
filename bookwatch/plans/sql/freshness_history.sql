with checks as (
    select unnest(generate_series(
        timestamptz '2026-07-14 01:00:00+00', max(loaded_at), interval 1 hour)) as checked_at
    from raw_listings
)
select checked_at, max(snapshot_timestamp) as latest_snapshot,
    (epoch_us(checked_at) - epoch_us(latest_snapshot)) / 1e6 as age_seconds,
    case when age_seconds is null or age_seconds > 21600 then 'error'
        when age_seconds > 7200 then 'warn' else 'pass' end as status
from checks
left join (select distinct loaded_at, snapshot_timestamp from raw_listings)
    on loaded_at <= checked_at
group by checked_at
