-- uses: recent_listings
select item_id,
    case when verdict = 404 then 'dead' when last_listed is not null then 'traded'
        when verdict = 200 or c.item_id is not null then 'quiet' else 'unknown' end as status,
    last_listed, name.en_us as item_name, quality.type as quality_type, level
from (from basket union select low_id from tier_pairs union select high_id from tier_pairs)
left join (
    select item_id, last(http_status order by fetched_at, probe_id) as verdict
    from item_probes
    where http_status in (200, 404)
    group by item_id
) using (item_id)
left join (select item_id, max(snapshot_timestamp) as last_listed from recent_listings group by all)
    using (item_id)
left join item_catalog c using (item_id)
