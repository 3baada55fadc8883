WITH
-- include decoded_feed
SELECT requested_num, count(DISTINCT num) AS other_ids,
    first(num ORDER BY arrival_seq) AS first_other_num,
    requested_num IN (SELECT num FROM identified WHERE num = requested_num) AS delivered
FROM identified
WHERE num <> requested_num
GROUP BY requested_num
