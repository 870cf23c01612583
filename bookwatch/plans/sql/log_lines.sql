-- Each log line without its carriage return, with the snapshot time or counts that it gives.
select collector_id, line_no, regexp_replace(line, '\r$', '') as text,
    case when regexp_full_match(text,
        'Snapshot time: \d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?\+00:00')
        then try_cast(text[16:] as timestamptz) end as logged_time,
    case when regexp_full_match(text, 'Matched \d+ listings across \d+ / \d+ items\.')
        then regexp_extract_all(text, '\d+')::bigint[] end as counts,
    case when regexp_full_match(text, 'Inserted up to \d+ rows\.')
        then regexp_extract(text, '\d+')::bigint end as inserted
from run_log
