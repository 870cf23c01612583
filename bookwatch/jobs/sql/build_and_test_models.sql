-- uses: books
with facts as (from books left join item_lookup using (item_id))
select test_name, (select count(*) from facts) as rows_tested, failures,
    if(failures = 0, 'pass', 'fail') as status
from (
    select 'not_null_item_id' as test_name, count(*) - count(item_id) as failures from facts
    union all select 'not_null_snapshot_timestamp', count(*) - count(snapshot_timestamp) from facts
    union all select 'not_null_min_price_gold', count(*) - count(gold) from facts
    union all select 'unique_item_snapshot', count(*)
    from (select 1 from facts group by item_id, snapshot_timestamp having count(*) > 1)
)
