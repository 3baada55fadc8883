WITH
-- include decoded_feed
, head AS (SELECT max(num) AS num FROM identified),
walls AS (
    SELECT num FROM raw_comics WHERE num >= 1 AND num < (SELECT num FROM head)
    UNION SELECT num FROM head
),
gaps AS (
    SELECT lag(num, 1, 0) OVER (ORDER BY num) + 1 AS gap_start, num - 1 AS gap_end FROM walls
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids,
    (SELECT count(*) FROM first_copies WHERE num BETWEEN gap_start AND gap_end) AS landed_ids,
    coalesce((SELECT max(num) FROM raw_comics) <= gap_end, true) AS is_tail
FROM gaps
WHERE gap_start <= gap_end
