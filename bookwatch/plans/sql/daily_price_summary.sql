-- uses: books
select item_id, (snapshot_timestamp at time zone 'America/Los_Angeles')::date as local_day,
    count(*) as snapshots, arg_min(gold, snapshot_timestamp) as open_gold, max(gold) as high_gold,
    min(gold) as low_gold, arg_max(gold, snapshot_timestamp) as close_gold,
    avg(supply) as avg_supply
from books
group by all
