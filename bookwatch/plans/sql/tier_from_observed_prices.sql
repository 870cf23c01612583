-- uses: pair_prices
select check_id, p.name, snapshot_timestamp,
    case sign(abs(low_price * 0.0001 - price_gold) - abs(high_price * 0.0001 - price_gold))
        when -1 then p.low_id when 1 then p.high_id end as matched_id,
    if(lower(trim(tier, ' ')) = 'gold', matched_id, p.low_id - matched_id + p.high_id) as gold_id
from price_checks c
join tier_pairs p on lower(trim(p.name, ' ')) = lower(trim(c.name, ' '))
left join pair_prices s
    on s.name = p.name and snapshot_timestamp between seen_at - interval 2 hour and seen_at
where lower(trim(tier, ' ')) in ('gold', 'silver')
    and seen_at is not null and price_gold is not null
qualify row_number() over (partition by check_id, p.name order by snapshot_timestamp desc) = 1
