-- uses: ingest_snapshots, merge_resolved_names
with items as (
    from basket union select item_id from resolve_item_names where item_id is not null
),
earlier as (from raw_listings union all by name from ingest_snapshots),
added as (
    select item_id
    from pull_entries
    anti join earlier using (snapshot_timestamp, auction_id)
    where item_id in (from items)
    qualify row_number() over (
        partition by snapshot_timestamp, auction_id order by pull_id, position) = 1
)
select item_id, item_name, item_id not in (from basket) as is_new, count(is_added) as stored_rows,
    count(*) filter (is_added) as added_rows
from items
left join merge_resolved_names using (item_id)
left join (
    select item_id, false as is_added from earlier union all select item_id, true from added
) using (item_id)
group by item_id, item_name
