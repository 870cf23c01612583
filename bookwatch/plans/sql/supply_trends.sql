-- uses: hourly_books
select item_id, snapshot_hour, supply as total_quantity, listings as listing_count,
    supply - previous_supply as quantity_change, listings - previous_listings as listing_change,
    quantity_change / nullif(previous_supply, 0) as quantity_change_ratio
from hourly_books
