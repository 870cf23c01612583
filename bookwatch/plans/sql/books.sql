-- The kept listings of each item and snapshot, measured in copper.
-- uses: judged_listings
select item_id, snapshot_timestamp, hour_no,
    min(unit_price) as price,
    (min(unit_price) * 0.0001)::decimal(20, 4) as gold,
    sum(quantity)::bigint as supply,
    count(*) as listings,
    count(distinct auction_id) as distinct_listings,
    stddev_samp(unit_price) as spread,
    stddev_samp(unit_price) / nullif(min(unit_price), 0) as cv,
    round(cv::decimal(38, 13), 4)::double as rounded_cv
from judged_listings
where kept
group by item_id, snapshot_timestamp, hour_no
