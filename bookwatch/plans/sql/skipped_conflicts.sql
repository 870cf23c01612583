select distinct batch_id, row_no, snapshot_timestamp, auction_id,
    b.item_id as offered_item_id, r.item_id as stored_item_id,
    b.quantity as offered_quantity, r.quantity as stored_quantity,
    b.unit_price as offered_unit_price, r.unit_price as stored_unit_price
from listing_backlog b
join raw_listings r using (snapshot_timestamp, auction_id)
where b.item_id is distinct from r.item_id
    or b.quantity is distinct from r.quantity
    or b.unit_price is distinct from r.unit_price
