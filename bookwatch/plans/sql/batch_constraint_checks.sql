with delivered as (select *, count(*) as copies from listing_backlog group by all),
keyed as (
    select *, snapshot_timestamp is not null and auction_id is not null
        and row_number() over (partition by batch_id, snapshot_timestamp, auction_id) = 2 as again
    from delivered
)
select batch_id, sum(copies)::bigint as delivered_rows, count(*) as distinct_rows,
    count(*) - count(snapshot_timestamp) as null_snapshots,
    count(*) - count(auction_id) as null_auction_ids,
    count(*) - count(item_id) as null_item_ids,
    count(*) filter (again) as repeated_keys,
    count(quantity) - count(try_cast(quantity as int)) as oversized_quantities,
    case when null_snapshots + null_auction_ids + null_item_ids > 0 then 'error'
        when repeated_keys + oversized_quantities > 0 then 'warn' else 'pass' end as status
from keyed
group by batch_id
