-- uses: recent_listings
select item_id, silent_since, resumed_at,
    (epoch_us(coalesce(resumed_at, newest)) - epoch_us(silent_since)) / 1e6 as silent_seconds,
    if(silent_seconds > 21600, 'error', 'warn') as severity
from (
    select *, lead(silent_since) over (partition by item_id order by silent_since) as resumed_at,
        max(silent_since) over () as newest
    from (select distinct item_id, snapshot_timestamp as silent_since from recent_listings)
)
where silent_seconds > 7200
