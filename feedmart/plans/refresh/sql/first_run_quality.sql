WITH loaded AS (
-- include bootstrap_history
),
newest AS (
-- include latest_record
)
SELECT * FROM (
-- include report_after_rebuild
)
WHERE (SELECT published_today FROM newest)
