WITH
-- include decoded_feed
SELECT fetched_at::DATE AS fetch_date, count(*) AS responses,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status >= 400 AND http_status <> 404) AS http_errors,
    count(*) FILTER (http_status < 400 AND NOT succeeded) AS bad_bodies,
    count(*) FILTER (succeeded) AS successes,
    count(DISTINCT requested_num) AS requested_ids,
    avg((NOT succeeded)::INT) AS failure_rate
FROM (SELECT DISTINCT * FROM responses)
GROUP BY fetch_date
