with offered as (
    select snapshot_timestamp, auction_id, item_id, quantity, unit_price
    from listing_backlog
    where batch_id not in (
        select batch_id from listing_backlog
        where snapshot_timestamp is null or auction_id is null or item_id is null)
    qualify row_number() over (
        partition by snapshot_timestamp, auction_id order by batch_id, row_no) = 1
)
select *, 'added' as outcome
from offered anti join raw_listings using (snapshot_timestamp, auction_id)
union all
select snapshot_timestamp, auction_id, item_id, quantity, unit_price, 'existing'
from raw_listings semi join offered using (snapshot_timestamp, auction_id)
