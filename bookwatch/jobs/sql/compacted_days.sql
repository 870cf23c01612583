-- The part of compact_raw_history that doesn't depend on the layout of the files.
select day, day < max(day) over () as closed, count(*) as row_count,
    count(distinct snapshot_timestamp) as snapshots, count(distinct item_id) as items,
    sum(quantity)::decimal(38, 0) as total_quantity,
    sum(unit_price)::decimal(38, 0) as total_unit_price, max(loaded_at) as last_loaded_at
from (select *, make_timestamp(epoch_us(snapshot_timestamp))::date as day from raw_listings)
group by day
