WITH
-- include decoded_feed
, records AS (SELECT DISTINCT arrival_seq, fetched_at, payload FROM sent),
entries AS (SELECT *, unnest(list_distinct(json_keys(payload))) AS key_name FROM records),
expected AS (
    SELECT true AS listed, unnest(['num', 'title', 'safe_title', 'alt', 'img', 'transcript',
        'link', 'news', 'year', 'month', 'day']) AS key_name
)
SELECT key_name, listed IS NOT NULL AS is_expected, count(arrival_seq) AS present,
    count(*) FILTER (json_type(payload, '/' || key_name) = 'NULL') AS null_values,
    (SELECT count(*) FROM records) - count(arrival_seq) AS absent,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM entries FULL JOIN expected USING (key_name)
GROUP BY key_name, listed
