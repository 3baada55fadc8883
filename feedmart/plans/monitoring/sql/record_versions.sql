WITH
-- include decoded_feed
, copies AS (
    SELECT DISTINCT num, arrival_seq, title, [title, safe_title, alt, transcript, img] AS content
    FROM identified
),
marked AS (
    SELECT *,
        content IS DISTINCT FROM lag(content) OVER (PARTITION BY num ORDER BY arrival_seq) AS opens
    FROM copies
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY num ORDER BY arrival_seq) AS version_no FROM marked
)
SELECT num, version_no::INT AS version_no, min(arrival_seq) AS first_seq,
    max(arrival_seq) AS last_seq, count(*) AS copies, title
FROM numbered
GROUP BY num, version_no, title
QUALIFY count(*) OVER (PARTITION BY num) > 1
