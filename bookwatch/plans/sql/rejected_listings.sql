-- uses: judged_listings
select snapshot_timestamp, auction_id, item_id,
    (unit_price * 0.0001)::decimal(20, 4) as unit_price_gold, quantity,
    case when unit_price > high then 'too_high' when unit_price < low then 'too_low'
        else 'below_floor' end as reason,
    case reason when 'too_high' then high when 'too_low' then low else q1 / 10 end / 10000
        as bound_gold
from judged_listings
where not kept
