with pages as (
    select searched_name, item_id, lower(name.en_us) = lower(searched_name) as is_equal
    from (select distinct searched_name from name_searches)
    left join item_catalog on searched_name != '' and name.en_us != '' and (
        contains(lower(name.en_us), lower(searched_name))
        or contains(lower(searched_name), lower(name.en_us)))
    qualify row_number() over (partition by searched_name order by item_id desc) <= 50
)
select searched_name,
    case when bool_or(is_equal) then 'MATCH' when count(item_id) > 0 then 'UNSURE'
        else 'MISS' end as status,
    max(item_id) filter (is_equal) as item_id, count(item_id)::int as page_size,
    if(status = 'UNSURE', list(item_id order by item_id desc)[:5], []) as candidate_ids
from pages
group by searched_name
