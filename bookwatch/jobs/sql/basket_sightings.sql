-- The first entry of each basket listing in each snapshot of the pulls.
-- uses: pull_entries
select snapshot_timestamp, auction_id, item_id, quantity, unit_price
from pull_entries
where item_id in (from basket)
qualify row_number() over (
    partition by snapshot_timestamp, auction_id order by pull_id, position) = 1
