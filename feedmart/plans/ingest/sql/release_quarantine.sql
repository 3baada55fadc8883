WITH
-- include decoded_feed
, first_valid AS (
    SELECT * FROM judged
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY num ORDER BY arrival_seq) = 1
)
SELECT num, v.title, v.safe_title, v.img AS img_url, v.alt AS alt_text, v.transcript,
    v.year, v.month, v.day, TIMESTAMP '2025-01-01' AS inserted_at,
    rejected.arrival_seq AS rejected_seq, rejected.reason, v.arrival_seq AS released_seq
FROM first_copies AS rejected JOIN first_valid AS v USING (num)
WHERE rejected.reason IS NOT NULL AND num NOT IN (SELECT num FROM raw_comics)
