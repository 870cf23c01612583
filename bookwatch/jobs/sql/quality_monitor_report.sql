-- uses: recent_listings, judged_listings, hourly_listing_counts, single_names
with calendar as (
    select (snapshot_hour at time zone 'UTC')::date as day,
        count(*) filter (missing) as missing_hours
    from hourly_listing_counts
    group by all
),
listings as (
    select r.*, q1, item_name, (r.snapshot_timestamp at time zone 'UTC')::date as day,
        row_number() over (partition by r.snapshot_timestamp, r.auction_id) as copy_no
    from recent_listings r
    left join judged_listings j on j.id = r.id
    left join single_names n on n.item_id = r.item_id
),
checks as (
    select day, missing_hours,
        count(id) - count(unit_price) as unpriced_rows,
        count(id) - count(quantity) as null_quantity_rows,
        count(*) filter (loaded_at > snapshot_timestamp + interval 2 hour) as late_rows,
        count(*) filter (10 * unit_price::double < q1) as penny_rows,
        count(*) filter (copy_no = 2) as repeated_keys,
        count(distinct item_id) filter (item_name is null) as unnamed_items,
        (select count(distinct item_id) from basket)
            - count(distinct item_id) filter (item_id in (from basket)) as absent_basket_items
    from calendar
    left join listings using (day)
    group by day, missing_hours
)
select *, if(failures = 0, 'pass', 'fail') as status
from (unpivot checks on columns(* exclude (day)) into name check_name value failures)
