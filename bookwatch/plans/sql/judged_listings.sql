-- Each priced listing with the quartiles of its book and the fence's verdict.
-- uses: recent_listings
select *,
    q1 - 1.5 * (q3 - q1) as low,
    q3 + 1.5 * (q3 - q1) as high,
    unit_price between low and high and 10 * unit_price::double >= q1 as kept
from recent_listings
join (
    select item_id, snapshot_timestamp,
        quantile_cont(unit_price::double, 0.25) as q1,
        quantile_cont(unit_price::double, 0.75) as q3
    from recent_listings
    group by all
) using (item_id, snapshot_timestamp)
where unit_price is not null
