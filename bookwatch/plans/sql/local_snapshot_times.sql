select snapshot_timestamp, listing_count,
    strftime(utc - interval 7 hour, '%Y-%m-%d %H:%M:%S') as fixed_local,
    strftime(pacific, '%Y-%m-%d %H:%M:%S') as zone_local,
    date_diff('hour', utc, pacific)::int as offset_hours, fixed_local != zone_local as differs
from (
    select snapshot_timestamp, count(*) as listing_count,
        snapshot_timestamp at time zone 'UTC' as utc,
        snapshot_timestamp at time zone 'America/Los_Angeles' as pacific
    from raw_listings
    group by snapshot_timestamp
)
