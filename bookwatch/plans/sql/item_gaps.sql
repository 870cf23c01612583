-- uses: recent_listings
with present as (
    select *, lead(hour_no) over (partition by item_id order by hour_no) as next_hour
    from (select distinct item_id, hour_no from recent_listings)
)
select item_id, to_timestamp(min(absent) * 3600) as first_missing_hour,
    to_timestamp(max(absent) * 3600) as last_missing_hour, count(*) as missing_hours,
    count(*) filter (absent not in (select hour_no from present)) as outage_hours
from (select item_id, hour_no, unnest(range(hour_no + 1, next_hour)) as absent from present)
group by item_id, hour_no
