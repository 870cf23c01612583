select snapshot_timestamp, auction_id, item_id, quantity, unit_price, batch_id
from listing_backlog
where snapshot_timestamp is not null and auction_id is not null and item_id is not null
qualify row_number() over (
    partition by snapshot_timestamp, auction_id order by batch_id, row_no) = 1
