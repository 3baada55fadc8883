WITH
-- include decoded_polls
SELECT polled_at::DATE AS poll_date, count(*) AS polls, count(*) FILTER (hit) AS hits,
    min(polled_at) FILTER (hit) AS first_hit_at,
    first(run_id ORDER BY polled_at, poll_id) FILTER (hit) AS run_id
FROM polls
GROUP BY poll_date
