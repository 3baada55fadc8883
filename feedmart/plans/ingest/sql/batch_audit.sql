WITH
-- include decoded_feed
SELECT
    (SELECT count(*) FROM responses) AS received,
    (SELECT count(*) FROM responses WHERE NOT succeeded) AS failed,
    (SELECT count(*) FROM judged WHERE num IS NULL) AS without_id,
    (SELECT count(*) - count(DISTINCT num) FROM identified) AS duplicates,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND r.num IS NOT NULL) AS already_stored,
    count(*) FILTER (reason IS NULL AND r.num IS NULL) AS new_rows
FROM first_copies f LEFT JOIN raw_comics r ON r.num = f.num
