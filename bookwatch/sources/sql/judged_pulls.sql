-- Every pull with its snapshot time, its entries as JSON and the first reason not to load it.
with timed as (
    select *,
        case
            when coalesce(last_modified, '') = '' then fetched_at
            when regexp_full_match(last_modified, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d '
                || '[A-Z][a-z][a-z] \d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d (GMT|UTC)')
            then try_strptime(last_modified[6:25], '%d %b %Y %H:%M:%S') at time zone 'UTC'
        end as snapshot_timestamp,
        case when http_status = 200 and json_valid(body) then body::json end as document
    from book_pulls
),
opened as (
    select *, coalesce(json_extract(document, '$.auctions[*]'), []) as entries from timed
),
checked as (
    select *,
        coalesce(json_type(document) = 'OBJECT', false)
        and coalesce(json_type(document, '$.auctions'), 'NULL') in ('ARRAY', 'NULL')
        and not list_contains([
            json_type(e) in ('OBJECT', 'NULL')
            and coalesce(json_type(e, '$.item'), 'NULL') in ('OBJECT', 'NULL')
            and list_has_all(
                ['BIGINT', 'UBIGINT', 'NULL'],
                json_type(e, ['$.id', '$.item.id', '$.quantity', '$.unit_price']))
            for e in entries], false) as readable,
        len([e for e in entries if (e ->> '$.id') is null or (e ->> '$.item.id') is null])
            as bad_listings
    from opened
)
select *,
    case
        when http_status is null then 'no_response'
        when http_status != 200 then 'http_error'
        when snapshot_timestamp is null then 'bad_header'
        when not readable then 'bad_body'
        when bad_listings > 0 then 'missing_field'
    end as reason
from checked
