-- uses: judged_pulls, pull_entries
with lows as (
    select item_id, (min(unit_price) * 0.0001)::decimal(20, 4) as gold
    from pull_entries
    where pull_id in (
        select last(pull_id order by snapshot_timestamp, pull_id)
        from judged_pulls
        where reason is null
        group by collector_id)
    group by item_id
)
select p.*, l.gold as low_min_gold, h.gold as high_min_gold,
    coalesce(round(l.gold, 2)::varchar, 'no data') as low_text,
    coalesce(round(h.gold, 2)::varchar, 'no data') as high_text
from tier_pairs p
left join lows l on l.item_id = low_id
left join lows h on h.item_id = high_id
