-- uses: books, judged_listings, recent_listings
with steps as (
    select item_id, snapshot_timestamp, row_number() over in_order as place,
        lag(snapshot_timestamp) over in_order as previous_snapshot,
        lag(price) over in_order as previous_price, lag(gold) over in_order as previous_min_gold
    from books
    window in_order as (partition by item_id order by snapshot_timestamp)
),
found as (
    select item_id, snapshot_timestamp, count(*) as undercut_count,
        (min(unit_price) * 0.0001)::decimal(20, 4) as lowest_undercut_gold
    from steps s
    join judged_listings j using (item_id, snapshot_timestamp)
    where kept and unit_price < previous_price
        and snapshot_timestamp <= previous_snapshot + interval 90 minute
        and not exists (
            from recent_listings r
            where r.item_id = s.item_id and r.snapshot_timestamp = s.previous_snapshot
                and r.auction_id = j.auction_id)
    group by all
)
select item_id, snapshot_timestamp, undercut_count, previous_min_gold, lowest_undercut_gold,
    place - max(if(undercut_count is null, place, 0)) over (partition by item_id order by place)
        as streak
from steps
left join found using (item_id, snapshot_timestamp)
qualify undercut_count is not null
