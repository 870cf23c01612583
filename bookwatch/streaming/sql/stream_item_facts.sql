-- uses: item_snapshot_facts
select * exclude (item_name) from item_snapshot_facts
