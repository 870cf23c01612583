-- uses: hourly_books
select item_id, count(*) as hours,
    case when count(distinct x) > 1 then regr_intercept(y, x) end as intercept,
    case when count(distinct x) > 1 then regr_slope(y, x) end as elasticity,
    case when count(distinct x) > 1 and count(distinct y) > 1 then regr_r2(y, x) end as r_squared
from (
    select item_id, ln(price / 10000) as y, ln(supply) as x
    from hourly_books
    where price > 0 and supply > 0
)
group by item_id
having count(*) >= 24
