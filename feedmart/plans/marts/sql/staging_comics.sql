SELECT num AS comic_id, title, safe_title, img_url, alt_text, transcript,
    year AS published_year, month AS published_month, day AS published_day,
    CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS published_date,
    inserted_at
FROM raw_comics
