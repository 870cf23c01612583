with latest as (
    select *, count(*) over (partition by item_id) as probe_count,
        case when http_status = 200 and json_valid(body) then body::json end as document
    from item_probes
    qualify row_number() over (partition by item_id order by fetched_at desc, probe_id desc) = 1
),
checked as (
    select *, case when json_type(document) = 'OBJECT'
        and list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(document, ['$.id', '$.level']))
        and list_has_all(['OBJECT', 'NULL'], json_type(document, ['$.quality']))
        and list_has_all(['VARCHAR', 'NULL'],
            json_type(document, ['$.name', '$.quality.type', '$.quality.name']))
        and try_cast(coalesce(document ->> '$.level', '0') as int) is not null
        then document end as detail
    from latest
)
select item_id,
    case when detail is not null then 'OK' when http_status = 404 then 'NOT_FOUND'
        else 'ERROR' end as status,
    http_status, detail ->> '$.name' as item_name, detail ->> '$.quality.type' as quality_type,
    (detail ->> '$.level')::int as level, probe_count
from checked
