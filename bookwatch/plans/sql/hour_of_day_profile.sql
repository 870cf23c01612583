-- uses: books
select item_id, hour(snapshot_timestamp at time zone 'America/Los_Angeles')::int as local_hour,
    count(*) as snapshots, median(price::double) / 10000 as median_price_gold,
    median(price::double) / nullif(min(overall), 0) as price_index, avg(supply) as avg_supply
from books
join (select item_id, median(price::double) as overall from books group by all) using (item_id)
group by all
