-- uses: hourly_books
select item_id, snapshot_hour, gold as price_gold, previous_gold as previous_price_gold,
    supply, previous_supply,
    (select min(l.snapshot_hour) from hourly_books l
        where l.item_id = h.item_id and l.hour_no > h.hour_no and l.price < 1.25 * h.previous_price
    ) as recovered_hour
from hourly_books h
where previous_price > 0 and previous_supply > 0
    and price >= 1.25 * previous_price and supply <= 0.75 * previous_supply
