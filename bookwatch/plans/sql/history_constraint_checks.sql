select test_name, (select count(*) from raw_listings) as rows_tested, failures,
    if(failures = 0, 'pass', 'fail') as status
from (
    select 'not_null_snapshot_timestamp' as test_name,
        count(*) - count(snapshot_timestamp) as failures
    from raw_listings
    union all select 'not_null_auction_id', count(*) - count(auction_id) from raw_listings
    union all select 'not_null_item_id', count(*) - count(item_id) from raw_listings
    union all select 'not_null_loaded_at', count(*) - count(loaded_at) from raw_listings
    union all select 'unique_snapshot_listing', count(*)
    from (select 1 from raw_listings group by snapshot_timestamp, auction_id having count(*) > 1)
)
