with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
shingles as materialized (
    select distinct doc_id, unnest([
        array_to_string(words[start:start + 4], ' ')
        for start in generate_series(1, greatest(len(words) - 4, 1))
    ]) as shingle
    from words
    where len(words) > 0
),
sizes as materialized (
    select doc_id, count(shingle) as size
    from documents left join shingles using (doc_id)
    group by doc_id
),
links as materialized (
    select one, other
    from (
        select a.doc_id as one, b.doc_id as other, count(*) as shared
        from shingles a join shingles b using (shingle)
        group by all
    )
    join sizes a on a.doc_id = one
    join sizes b on b.doc_id = other
    where 100 * shared >= 75 * (a.size + b.size - shared)
),
reach (doc_id, reached) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reach join links on reached = one
)
select doc_id, size as n_shingles, min(reached) as component_id, doc_id = min(reached) as kept
from sizes join reach using (doc_id)
group by doc_id, size
