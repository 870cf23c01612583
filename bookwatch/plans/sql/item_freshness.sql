select *,
    case when age_seconds is null then 'never' when age_seconds > 21600 then 'error'
        when age_seconds > 7200 then 'warn' else 'pass' end as status
from (
    select item_id, max(snapshot_timestamp) as latest_snapshot,
        (epoch_us((select max(snapshot_timestamp) from raw_listings)) - epoch_us(latest_snapshot))
            / 1e6 as age_seconds
    from basket
    left join raw_listings using (item_id)
    group by item_id
)
