-- A common table expression: each poll once, and whether it saw a comic dated that day.
polls AS (
    SELECT DISTINCT poll_id, run_id, polled_at,
        [try_cast(regexp_extract(part, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
            FOR part IN [body ->> 'year', body ->> 'month', body ->> 'day']]
            IS NOT DISTINCT FROM [year(polled_at), month(polled_at), day(polled_at)] AS hit
    FROM (
        SELECT *, CASE WHEN http_status < 400 AND json_valid(payload) THEN payload END AS body
        FROM head_polls
    )
)
