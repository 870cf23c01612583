-- uses: hourly_books
select item_id, (snapshot_hour at time zone 'UTC')::date as day, count(*) as hours,
    avg(rounded_cv) as avg_cv, count(move) as return_count, stddev_samp(move) as return_stddev
from (
    select *, case when price > 0 and previous_price > 0 then ln(price / previous_price) end as move
    from hourly_books
)
group by all
