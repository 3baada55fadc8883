WITH cells AS (
    SELECT num, column_name, cell FROM raw_comics
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (title, safe_title, img_url, alt_text, transcript))
)
SELECT column_name, count(num) AS total_rows, count(num) - count(cell) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(*) FILTER (cell IN ('None', 'nan')) AS placeholder_rows,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INT AS max_length, avg(length(cell)) AS avg_length
FROM unnest(['title', 'safe_title', 'img_url', 'alt_text', 'transcript']) AS names (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
