-- uses: recent_listings, judged_listings
select r.item_id, count(*) as raw_rows,
    count(*) filter (s.id is null) as before_cutoff,
    count(*) filter (s.id is not null and r.unit_price is null) as unpriced,
    count(*) filter (j.unit_price > j.high) as too_high,
    count(*) filter (j.unit_price <= j.high and not j.kept) as too_low,
    count(*) filter (j.kept) as kept
from raw_listings r
left join recent_listings s on s.id = r.id
left join judged_listings j on j.id = r.id
group by r.item_id
