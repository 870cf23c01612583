-- uses: pull_entries
with lows as (
    select item_id, snapshot_timestamp, min(unit_price) as price from pull_entries group by all
),
votes as (
    select name, low_id, high_id, count(h.price - l.price) as snapshots,
        case sign(sum(sign(h.price - l.price))) when 1 then high_id when -1 then low_id end
            as gold_id,
        (low_id in (from basket))::int + (high_id in (from basket))::int as held
    from tier_pairs
    left join lows l on l.item_id = low_id
    left join lows h on h.item_id = high_id and h.snapshot_timestamp = l.snapshot_timestamp
    group by name, low_id, high_id
)
select name, snapshots, gold_id, gold_id = greatest(low_id, high_id) as higher_id_is_gold,
    case when held = 2 then 'both' when held = 0 then 'neither'
        when gold_id is null then 'undecided' when gold_id in (from basket) then 'gold'
        else 'silver' end as basket_holds
from votes
