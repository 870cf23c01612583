-- uses: judged_pulls, pull_entries
select p.pull_id,
    replace(strftime(p.snapshot_timestamp at time zone 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        '.000000', '') as snapshot_iso,
    count(e.item_id) as matched_listings, count(distinct e.item_id) as matched_items,
    (select count(*) from basket) as basket_size
from judged_pulls p
left join (from pull_entries semi join basket using (item_id)) e using (pull_id)
where reason is null
group by p.pull_id, p.snapshot_timestamp
