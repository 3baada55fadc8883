SELECT * EXCLUDE (published_year, published_month, published_day, inserted_at),
-- include title_lengths
, inserted_at
FROM (
-- include staging_comics
)
