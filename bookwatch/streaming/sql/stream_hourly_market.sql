-- uses: recent_listings
select item_id, to_timestamp(hour_no * 3600) as snapshot_hour, count(*) as row_count,
    (min(unit_price) * 0.0001)::decimal(20, 4) as min_price_gold,
    (max(unit_price) * 0.0001)::decimal(20, 4) as max_price_gold,
    avg(unit_price) / 10000 as avg_price_gold, stddev_samp(unit_price) / 10000 as price_stddev,
    sum(quantity)::bigint as total_quantity
from recent_listings
where unit_price is not null
group by item_id, hour_no
