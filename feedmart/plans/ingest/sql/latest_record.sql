WITH
-- include decoded_feed
SELECT num, arrival_seq, payload ->> 'title' AS title, year, month, day,
    coalesce(year = 2025 AND month = 1 AND day = 1, false) AS published_today
FROM first_copies
ORDER BY num DESC
LIMIT 1
