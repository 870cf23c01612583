with captured as (
    select distinct
        if(snapshot_timestamp < timestamptz '2026-07-14 00:03:11+00', 'before', 'after') as period,
        epoch_us(snapshot_timestamp) // 3600000000 as hour_no
    from raw_listings
)
select period, to_timestamp(min(hour_no) * 3600) as first_hour,
    to_timestamp(max(hour_no) * 3600) as last_hour,
    max(hour_no) - min(hour_no) + 1 as expected_hours, count(*) as captured_hours,
    captured_hours / expected_hours as coverage,
    count(*) filter (gap > 0) as gap_count, coalesce(max(gap), 0) as longest_gap_hours
from (
    select *, lead(hour_no) over (partition by period order by hour_no) - hour_no - 1 as gap
    from captured
)
group by period
