SELECT max(inserted_at) AS last_loaded_at, TIMESTAMP '2025-01-01' AS checked_at,
    date_sub('second', last_loaded_at, checked_at) AS age_seconds
FROM raw_comics
