WITH comics AS (
    SELECT comic_id, list(DISTINCT strftime(published_date, '%Y%m%d')) AS own_keys
    FROM mart_comics
    WHERE comic_id IS NOT NULL AND published_date IS NOT NULL
    GROUP BY comic_id
),
counted AS (
    SELECT c.comic_id, count(f.comic_id) AS facts,
        count(f.comic_id) FILTER (date_key IS NULL OR NOT list_contains(own_keys, date_key))
            AS misdated
    FROM comics c LEFT JOIN mart_facts f ON f.comic_id = c.comic_id
    GROUP BY c.comic_id
)
SELECT *,
    CASE facts WHEN 0 THEN 'no_fact' WHEN 1 THEN 'wrong_date' ELSE 'several_facts' END AS problem
FROM counted
WHERE facts <> 1 OR misdated > 0
