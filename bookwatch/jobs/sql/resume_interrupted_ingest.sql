-- uses: basket_sightings
select snapshot_timestamp, item_id, count(*) as listing_count,
    sum(quantity)::bigint as total_quantity, sum(unit_price)::bigint as total_unit_price
from basket_sightings
group by all
