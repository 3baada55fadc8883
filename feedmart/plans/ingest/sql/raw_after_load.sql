-- The raw table once the valid, unstored records of `wanted` have been added.
SELECT * FROM raw_comics
UNION ALL
SELECT num, title, safe_title, img, alt, transcript, year, month, day, TIMESTAMP '2025-01-01'
FROM wanted
WHERE reason IS NULL AND num NOT IN (SELECT num FROM raw_comics)
