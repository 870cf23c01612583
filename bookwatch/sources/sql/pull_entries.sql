-- Every entry of every usable pull.
-- uses: judged_pulls
select pull_id, position::int as position, snapshot_timestamp,
    (entry ->> '$.id')::bigint as auction_id,
    (entry ->> '$.item.id')::bigint as item_id,
    (entry ->> '$.quantity')::bigint as quantity,
    (entry ->> '$.unit_price')::bigint as unit_price
from (
    select pull_id, snapshot_timestamp,
        unnest(entries) as entry, generate_subscripts(entries, 1) as position
    from judged_pulls
    where reason is null
)
