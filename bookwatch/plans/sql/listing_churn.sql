-- uses: recent_listings
with steps as (
    select *, lag(snapshot_timestamp) over (partition by item_id order by snapshot_timestamp)
        as previous_snapshot
    from (select distinct item_id, snapshot_timestamp from recent_listings)
    qualify snapshot_timestamp <= previous_snapshot + interval 90 minute
),
later as (
    select s.*, auction_id, coalesce(quantity, 0) as has
    from steps s join recent_listings using (item_id, snapshot_timestamp)
),
earlier as (
    select s.*, auction_id, coalesce(quantity, 0) as had
    from steps s
    join recent_listings r on r.item_id = s.item_id and r.snapshot_timestamp = previous_snapshot
)
select item_id, snapshot_timestamp, previous_snapshot,
    count(*) - count(had) as new_listings, count(*) - count(has) as gone_listings,
    count(has - had) as continued_listings,
    sum(if(had is null, has, 0))::bigint as quantity_added,
    sum(if(has is null, had, 0))::bigint as quantity_removed,
    sum(coalesce(has - had, 0))::bigint as quantity_shift
from later
full join earlier using (item_id, snapshot_timestamp, previous_snapshot, auction_id)
group by all
