-- uses: pull_entries
with new_items as (
    select high_id from tier_pairs where low_id in (from basket)
    union select low_id from tier_pairs where high_id in (from basket)
    except from basket
)
select snapshot_timestamp, auction_id, item_id, quantity, unit_price
from pull_entries
anti join raw_listings using (snapshot_timestamp, auction_id)
where item_id in (from new_items)
qualify row_number() over (
    partition by snapshot_timestamp, auction_id order by pull_id, position) = 1
