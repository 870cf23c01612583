-- uses: log_lines
select collector_id, run as line_no, max(logged_time) as snapshot_timestamp,
    arg_min(counts[1], place) as matched, arg_min(counts[2], place) as items_matched,
    arg_min(counts[3], place) as basket_size, arg_min(inserted, place) as inserted_up_to,
    case when count(inserted) > 0 then 'loaded'
        when bool_or(text = 'Nothing to insert.') then 'empty' else 'unfinished' end as outcome,
    arg_min(warned, place) as used_request_time
from (
    select * exclude (line_no), line_no as place,
        max(if(logged_time is null, null, line_no)) over in_order as run,
        starts_with(lag(text, 1, '') over in_order, 'WARNING') as warned
    from log_lines
    window in_order as (partition by collector_id order by line_no)
)
where run is not null
group by collector_id, run
