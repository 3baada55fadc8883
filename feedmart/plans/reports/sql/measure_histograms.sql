SELECT measure, bucket_from::BIGINT AS bucket_from, count(*) AS facts,
    count(*) / (SELECT count(*) FROM mart_facts) AS share
FROM (
    SELECT 'cost_euros', floor(cost_euros / 25) * 25 FROM mart_facts
    UNION ALL SELECT 'views', floor(views / 1000) * 1000 FROM mart_facts
    UNION ALL SELECT 'reviews', floor(reviews) FROM mart_facts
) AS buckets (measure, bucket_from)
GROUP BY measure, bucket_from
