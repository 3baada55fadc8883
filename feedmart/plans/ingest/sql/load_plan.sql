WITH
-- include decoded_feed
, marks AS (
    SELECT count(*) AS stored_rows, coalesce(max(num), 0) AS high_water_mark,
        (SELECT coalesce(max(num), 0) FROM identified) AS feed_head
    FROM raw_comics
)
SELECT *, stored_rows = 0 AS needs_backfill,
    CASE WHEN feed_head - 1 > high_water_mark THEN high_water_mark + 1 END AS gap_start,
    CASE WHEN feed_head - 1 > high_water_mark THEN feed_head - 1 END AS gap_end,
    coalesce(gap_end - gap_start + 1, 0) AS gap_size
FROM marks
