-- uses: log_lines
with logged as (
    select collector_id, logged_time, epoch_us(logged_time) // 3600000000 as hour_no,
        min(line_no) as first_line, count(*) as mentions,
        row_number() over (partition by collector_id order by logged_time) as place
    from log_lines
    where logged_time is not null
    group by collector_id, logged_time
),
captured as (
    select distinct epoch_us(snapshot_timestamp) // 3600000000 as hour_no from raw_listings
)
select a.collector_id, a.logged_time as snapshot_before, b.logged_time as snapshot_after,
    b.hour_no - a.hour_no - 1 as missing_hours,
    case when a.mentions > 1 then 'repeated_snapshot'
        when exists (
            from log_lines l
            where l.collector_id = a.collector_id and starts_with(l.text, 'Traceback')
                and l.line_no > a.first_line and l.line_no < b.first_line
        ) then 'failed_run'
        else 'no_run' end as cause,
    not exists (from captured c where c.hour_no > a.hour_no and c.hour_no < b.hour_no)
        as market_wide
from logged a
join logged b on b.collector_id = a.collector_id and b.place = a.place + 1
where b.hour_no > a.hour_no + 1
