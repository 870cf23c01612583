-- uses: judged_pulls
select pull_id, readable, last_modified, if(readable, len(entries), null) as listing_count,
    if(readable, entries[1] ->> '$.item.id', null)::bigint as sample_item_id,
    if(readable, entries[1] ->> '$.quantity', null)::bigint as sample_quantity,
    if(readable, entries[1] ->> '$.unit_price', null)::bigint as sample_unit_price
from judged_pulls
