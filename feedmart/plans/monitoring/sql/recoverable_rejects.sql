WITH
-- include decoded_feed
, mended AS (
    SELECT num, min(arrival_seq) AS valid_seq FROM judged WHERE reason IS NULL GROUP BY num
)
SELECT num, reason, arrival_seq AS rejected_seq, valid_seq, valid_seq IS NOT NULL AS recoverable
FROM first_copies LEFT JOIN mended USING (num)
WHERE reason IS NOT NULL AND num NOT IN (SELECT num FROM raw_comics)
