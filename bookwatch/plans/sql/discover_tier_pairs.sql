select folded as name, ids[2] as low_id, ids[1] as high_id, len(ids) as id_count,
    exists (from tier_pairs p where list_reverse_sort([p.low_id, p.high_id]) = ids[:2]) as known,
    (ids[1] in (select item_id from raw_listings))::int
        + (ids[2] in (select item_id from raw_listings))::int as listed_ids
from (
    select lower(name.en_us) as folded, list(item_id order by item_id desc) as ids
    from item_catalog
    group by folded
)
where folded != '' and len(ids) >= 2
