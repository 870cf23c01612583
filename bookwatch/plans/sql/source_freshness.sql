select timestamptz '2026-07-28 21:00:00+00' as as_of, latest_snapshot,
    (epoch_us(as_of) - epoch_us(latest_snapshot)) / 1e6 as age_seconds,
    case when age_seconds is null or age_seconds > 21600 then 'error'
        when age_seconds > 7200 then 'warn' else 'pass' end as status
from (select max(snapshot_timestamp) as latest_snapshot from raw_listings)
