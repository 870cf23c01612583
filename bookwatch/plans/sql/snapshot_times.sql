-- uses: judged_pulls
select pull_id, snapshot_timestamp,
    case when coalesce(last_modified, '') = '' then 'request'
        when snapshot_timestamp is null then 'invalid' else 'header' end as time_source,
    (epoch_us(fetched_at) - epoch_us(snapshot_timestamp)) / 1e6 as lag_seconds,
    snapshot_timestamp is not null and row_number() over (
        partition by collector_id, snapshot_timestamp order by pull_id) > 1 as repeated
from judged_pulls
where http_status = 200
