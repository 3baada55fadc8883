WITH
-- include decoded_feed
, placed AS (
    SELECT *, row_number() OVER by_time AS place, lead(fetched_at) OVER by_time AS next_at,
        row_number() OVER (PARTITION BY succeeded ORDER BY fetched_at, arrival_seq) AS place_in_kind
    FROM (SELECT DISTINCT * FROM responses)
    WINDOW by_time AS (ORDER BY fetched_at, arrival_seq)
)
SELECT first(arrival_seq ORDER BY place) AS first_seq, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, last(next_at ORDER BY place) AS recovered_at,
    count(*) AS failures, count(DISTINCT requested_num) AS ids_affected
FROM placed
WHERE NOT succeeded
GROUP BY place - place_in_kind
HAVING count(*) >= 3
