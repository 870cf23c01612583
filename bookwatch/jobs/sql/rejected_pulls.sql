-- uses: judged_pulls
select pull_id, collector_id, fetched_at, reason,
    if(reason = 'missing_field', bad_listings, null) as bad_listings
from judged_pulls
where reason is not null
