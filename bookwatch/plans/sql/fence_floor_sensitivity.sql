-- uses: judged_listings
with floors as (select unnest([0, 5, 10, 25, 50]) as floor_percent),
tried as (
    select *, unit_price between low and high as in_reach,
        in_reach and 100 * unit_price::double >= q1 * floor_percent as ok
    from (select *, unnest([0, 5, 10, 25, 50]) as floor_percent from judged_listings)
),
per_book as (
    select floor_percent, count(*) filter (ok) as kept_rows,
        count(*) filter (in_reach and not ok) as dropped,
        min(unit_price) filter (ok) is distinct from min(unit_price) filter (kept) as changed
    from tried
    group by floor_percent, item_id, snapshot_timestamp
)
select floor_percent, coalesce(sum(kept_rows), 0)::bigint as kept_rows,
    coalesce(sum(dropped), 0)::bigint as dropped_by_floor,
    count(*) filter (changed) as changed_minima
from floors
left join per_book using (floor_percent)
group by floor_percent
