WITH loads AS (
    SELECT inserted_at,
        coalesce(max(max(num)) OVER (
            ORDER BY inserted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS mark_before,
        lag(inserted_at) OVER (ORDER BY inserted_at) AS previous_at
    FROM raw_comics
    WHERE inserted_at IS NOT NULL
    GROUP BY inserted_at
)
SELECT inserted_at, count(*) AS loaded_rows, min(num) AS first_num, max(num) AS last_num,
    mark_before, count(*) FILTER (num < mark_before) AS repaired_rows,
    date_sub('second', previous_at, inserted_at) AS seconds_since_previous
FROM raw_comics JOIN loads USING (inserted_at)
GROUP BY inserted_at, mark_before, previous_at
