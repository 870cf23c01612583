-- uses: resolve_item_names, single_names
select item_id, coalesce(item_name, offer) as item_name,
    case when n.item_id is null then 'inserted'
        when n.item_name is null and offer is not null then 'filled' else 'kept' end as action
from single_names n
full join (
    select item_id, last(s.searched_name order by searched_at, search_id) as offer
    from resolve_item_names
    join name_searches s using (search_id)
    where item_id is not null
    group by item_id
) using (item_id)
