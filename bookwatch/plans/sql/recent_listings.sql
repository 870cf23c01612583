-- The history since the cutoff.
select *, epoch_us(snapshot_timestamp) // 3600000000 as hour_no
from raw_listings
where snapshot_timestamp >= timestamptz '2026-07-14 00:03:11+00'
