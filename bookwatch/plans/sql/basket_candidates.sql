-- uses: pull_entries
select row_number() over (order by listing_count desc, item_id)::int as position,
    item_id, name.en_us as item_name, listing_count, snapshot_count
from (
    select item_id, count(distinct auction_id) as listing_count,
        count(distinct snapshot_timestamp) as snapshot_count
    from pull_entries
    where item_id not in (from basket)
    group by item_id
)
left join item_catalog using (item_id)
qualify position <= 100
