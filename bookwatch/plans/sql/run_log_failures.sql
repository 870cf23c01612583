-- uses: log_lines
with tracebacks as (
    select collector_id, line_no as place, lag(text, 1, '') over in_order as above,
        last_value(logged_time ignore nulls) over in_order as after_snapshot,
        lead(if(starts_with(text, ' '), null, regexp_extract(text, '^[^:]*')) ignore nulls)
            over in_order as error
    from log_lines
    where text != ''
    window in_order as (partition by collector_id order by line_no)
    qualify starts_with(text, 'Traceback')
),
grouped as (
    select *, coalesce(
        max(if(above like '%exception:' or above like '%exception occurred:', null, place))
            over in_order,
        min(place) over in_order) as line_no
    from tracebacks
    window in_order as (partition by collector_id order by place)
)
select collector_id, line_no, count(*) as traceback_count,
    first(error order by place) as root_error, last(error order by place) as final_error,
    first(after_snapshot order by place) as after_snapshot
from grouped
group by collector_id, line_no
