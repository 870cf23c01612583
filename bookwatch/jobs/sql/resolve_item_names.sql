with hits as (
    select search_id, place, hit.data.id as id, hit.data.name.en_us as hit_name
    from (
        select search_id, unnest(results) as hit, generate_subscripts(results, 1) as place
        from name_searches
    )
    where hit.data.id is not null
)
select search_id, searched_name,
    case when bool_or(results is null) then 'ERROR'
        when bool_or(lower(hit_name) = lower(searched_name)) then 'MATCH'
        when count(id) > 0 then 'UNSURE' else 'MISS' end as status,
    max(id) filter (lower(hit_name) = lower(searched_name)) as item_id,
    if(status = 'UNSURE', list(id order by id desc, place)[:5], []) as candidate_ids,
    if(status = 'UNSURE', list(hit_name order by id desc, place)[:5], []) as candidate_names
from name_searches
left join hits using (search_id)
group by search_id, searched_name
