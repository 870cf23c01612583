-- One name for each id of the lookup.
select item_id, min(item_name) as item_name from item_lookup where item_id is not null group by all
