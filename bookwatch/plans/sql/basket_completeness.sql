select snapshot_timestamp, basket_size, items_present,
    basket_size - items_present as items_missing,
    items_present / nullif(basket_size, 0) as share_present, stray_items
from (
    select snapshot_timestamp, (select count(distinct item_id) from basket) as basket_size,
        count(distinct item_id) filter (item_id in (from basket)) as items_present,
        count(distinct item_id) filter (item_id not in (from basket)) as stray_items
    from raw_listings
    group by snapshot_timestamp
)
