-- uses: recent_listings
select to_timestamp(hour_no * 3600) as snapshot_hour, count(item_id) as listing_count,
    count(distinct snapshot_timestamp) as snapshot_count, count(distinct item_id) as item_count,
    count(item_id) = 0 as missing
from (select unnest(generate_series(min(hour_no), max(hour_no))) as hour_no from recent_listings)
left join recent_listings using (hour_no)
group by hour_no
