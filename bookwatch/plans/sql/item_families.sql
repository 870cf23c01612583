with recursive links as (
    select low_id as a, high_id as b from tier_pairs
    union select high_id, low_id from tier_pairs
    union select x.item_id, y.item_id
    from item_catalog x
    join item_catalog y on lower(x.name.en_us) = lower(y.name.en_us) and x.name.en_us != ''
),
reached as (
    select item_id, item_id as other
    from (select item_id from item_catalog union select a from links)
    union
    select item_id, b from reached join links on a = other
)
select item_id, min(other) as family_id, max(other) as newest_id, count(*) as family_size
from reached
group by item_id
