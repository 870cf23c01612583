with problems as (
    select item_id, 'basket_repeat' as problem from basket group by item_id having count(*) > 1
    union select item_id, 'lookup_repeat' from item_lookup group by item_id having count(*) > 1
    union select item_id, 'no_name'
    from (from basket union select item_id from raw_listings
        except select item_id from item_lookup where item_name is not null)
    union select item_id, 'not_in_basket' from item_lookup anti join basket using (item_id)
    union select item_id, 'not_in_catalog' from basket anti join item_catalog using (item_id)
    union select item_id, 'name_differs'
    from item_lookup join item_catalog using (item_id) where item_name != name.en_us
    union select item_id, 'never_listed' from basket anti join raw_listings using (item_id)
)
select item_id, problem,
    (select count(*) from raw_listings r where r.item_id = p.item_id) as raw_rows
from problems p
where item_id is not null
