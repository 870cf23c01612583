-- uses: books, single_names
select item_id, item_name, snapshots, avg_cv, median_cv, max_cv,
    row_number() over (order by avg_cv desc, item_id)::int as position,
    case when median_cv < 0.1 then 'stable' when median_cv >= 0.5 then 'volatile'
        else 'moderate' end as band
from (
    select item_id, count(*) as snapshots, avg(round(rounded_cv * 10000)) / 10000 as avg_cv,
        median(round(rounded_cv * 10000)) / 10000 as median_cv, max(rounded_cv) as max_cv
    from books
    where cv is not null
    group by item_id
)
left join single_names using (item_id)
