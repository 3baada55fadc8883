WITH
-- include decoded_feed
SELECT fetched_at::DATE AS fetch_date,
    CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN title IS NULL THEN 'null_title'
        WHEN make_date(year, month, day) > fetched_at::DATE THEN 'future_date'
        ELSE 'ok'
    END AS verdict,
    count(DISTINCT arrival_seq) AS records
FROM judged
GROUP BY fetch_date, verdict
