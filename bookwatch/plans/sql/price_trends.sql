-- uses: hourly_books
select item_id, snapshot_hour, gold as price_gold,
    (gold - previous_gold)::decimal(20, 4) as change_gold,
    (price - previous_price) / nullif(previous_price, 0) as change_ratio,
    avg(price) over (partition by item_id order by hour_no range 23 preceding) / 10000
        as avg_24h_gold
from hourly_books
