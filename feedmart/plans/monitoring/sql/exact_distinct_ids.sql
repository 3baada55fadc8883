-- The true counts that approx_distinct_ids estimates.
WITH
-- include decoded_feed
, dated AS (
    SELECT num, fetched_at::DATE AS fetch_date,
        fetch_date = min(fetch_date) OVER (PARTITION BY num) AS is_new
    FROM identified
)
SELECT fetch_date, count(*) AS records, count(DISTINCT num) AS ids_on_day,
    (sum(count(DISTINCT num) FILTER (is_new)) OVER (ORDER BY fetch_date))::BIGINT AS ids_to_date
FROM dated
GROUP BY fetch_date
