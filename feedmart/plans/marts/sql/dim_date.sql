SELECT DISTINCT
-- include calendar_attributes
FROM (
-- include staging_comics
)
ORDER BY published_date NULLS LAST
