-- uses: books
select b.item_id, b.snapshot_timestamp, p.snapshot_timestamp as previous_snapshot,
    b.price / p.price as price_ratio, b.supply / p.supply as supply_ratio
from books b
asof join books p on p.item_id = b.item_id and b.snapshot_timestamp > p.snapshot_timestamp
where b.snapshot_timestamp <= p.snapshot_timestamp + interval 90 minute
    and p.price > 0 and p.supply > 0 and b.price >= 1.25 * p.price and b.supply <= 0.75 * p.supply
