-- uses: judged_listings
select auction_id, item_id, (unit_price * 0.0001)::decimal(20, 4) as unit_price_gold,
    quantity::int as quantity, snapshot_timestamp, to_timestamp(hour_no * 3600) as snapshot_hour
from judged_listings
where kept
