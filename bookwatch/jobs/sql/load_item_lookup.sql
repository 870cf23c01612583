select item_id, nullif(item_name, '') as item_name from item_lookup
