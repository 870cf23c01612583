-- uses: log_lines
with claims as (
    select m.collector_id, s.logged_time as snapshot_timestamp, max(m.counts[1]) as claim
    from (from log_lines where counts is not null) m
    asof join (from log_lines where logged_time is not null) s
        on m.collector_id = s.collector_id and m.line_no > s.line_no
    group by all
)
select snapshot_timestamp, logged_listings, coalesce(found, 0) as stored_listings,
    case when logged_listings is null then 'unlogged'
        when logged_listings = stored_listings then 'ok'
        when logged_listings > stored_listings then 'short' else 'excess' end as status
from (select snapshot_timestamp, sum(claim)::bigint as logged_listings from claims group by all)
full join (select snapshot_timestamp, count(*) as found from raw_listings group by all)
    using (snapshot_timestamp)
