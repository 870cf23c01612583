-- uses: books, single_names
select b.item_id, item_name, b.snapshot_timestamp, b.gold as min_price_gold,
    b.supply as total_quantity, b.listings as listing_count, e.gold as earlier_price_gold,
    (b.price - e.price) / nullif(e.price, 0) as change_ratio
from (from books qualify snapshot_timestamp = max(snapshot_timestamp) over (partition by item_id)) b
asof left join books e
    on e.item_id = b.item_id and b.snapshot_timestamp - interval 24 hour >= e.snapshot_timestamp
left join single_names n on n.item_id = b.item_id
