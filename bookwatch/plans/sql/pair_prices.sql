-- Each pair's two lowest prices, in every stored snapshot that has both.
with lows as (
    select item_id, snapshot_timestamp, min(unit_price) as price
    from raw_listings
    where unit_price is not null
    group by all
)
select p.*, l.snapshot_timestamp, l.price as low_price, h.price as high_price,
    case when l.price > h.price then low_id when h.price > l.price then high_id end as dearer_id,
    l.snapshot_timestamp >= timestamptz '2026-07-14 00:03:11+00' as is_recent
from tier_pairs p
join lows l on l.item_id = low_id
join lows h on h.item_id = high_id and h.snapshot_timestamp = l.snapshot_timestamp
