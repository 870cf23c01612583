-- Each item's last book of every hour, with the values of the clock hour before.
-- uses: books
with latest as (
    select * from books
    qualify snapshot_timestamp = max(snapshot_timestamp) over (partition by item_id, hour_no)
)
select h.*, to_timestamp(h.hour_no * 3600) as snapshot_hour,
    p.price as previous_price, p.gold as previous_gold,
    p.supply as previous_supply, p.listings as previous_listings
from latest h
left join latest p on p.item_id = h.item_id and p.hour_no = h.hour_no - 1
