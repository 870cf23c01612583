-- uses: hourly_books
select item_id, count(*) as hours,
    case when count(*) >= 3 and count(distinct price) > 1 and count(distinct supply) > 1
        then corr(price, supply) end as level_corr,
    count(ds) as changes,
    case when count(ds) >= 3 and count(distinct dp) > 1 and count(distinct ds) > 1
        then corr(dp, ds) end as change_corr
from (
    select *, supply - previous_supply as ds, if(ds is null, null, price - previous_price) as dp
    from hourly_books
    where supply is not null
)
group by item_id
