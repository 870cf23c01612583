-- `levenshtein` counts bytes, so each character of a pair is first given a one-byte stand-in.
with wanted as (
    select distinct searched_name, lower(trim(searched_name, ' ')) as typed from name_searches
),
items as (
    select item_id, name.en_us as item_name, lower(trim(name.en_us, ' ')) as known
    from item_catalog
    where known != ''
),
near as (
    select *, array_to_string(list_distinct(string_split(typed || known, '')), '') as letters,
        array_to_string([chr(code::int) for code in range(1, length(letters) + 1)], '') as codes
    from wanted
    join items on abs(length(typed) - length(known)) <= 2 and levenshtein(typed, known) <= 8
),
best as (
    select searched_name, item_id, item_name,
        levenshtein(translate(typed, letters, codes), translate(known, letters, codes))::int
            as distance
    from near
    where distance <= 2
    qualify row_number() over (partition by searched_name order by distance, item_id desc) = 1
)
select searched_name, item_id, item_name, distance
from wanted
left join best using (searched_name)
where typed != '' and typed not in (select known from items)
