-- uses: hourly_books
with moves as (
    select item_id, hour_no,
        case when price > 0 and previous_price > 0 then ln(price / previous_price) end as dp,
        case when supply > 0 and previous_supply > 0 then ln(supply / previous_supply) end as ds
    from hourly_books
)
select p.item_id, (p.hour_no - s.hour_no)::int as lag_hours, count(*) as pairs,
    case when count(distinct p.dp) > 1 and count(distinct s.ds) > 1
        then corr(p.dp, s.ds) end as correlation
from moves p
join moves s on s.item_id = p.item_id and s.hour_no between p.hour_no - 6 and p.hour_no
where p.dp is not null and s.ds is not null
group by all
having count(*) >= 3
