-- uses: pair_prices
select p.name, count(low_price) as snapshots,
    count(*) filter (low_price > high_price) as low_dearer,
    count(*) filter (low_price < high_price) as high_dearer,
    count(*) filter (low_price = high_price) as ties,
    case when snapshots < 24 then 'too_few'
        when 4 * greatest(low_dearer, high_dearer) >= 3 * snapshots then 'decided'
        else 'contested' end as status,
    if(status = 'decided', mode(dearer_id), null) as gold_id
from tier_pairs p
left join pair_prices s on s.name = p.name and is_recent
group by p.name
