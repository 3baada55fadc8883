WITH
-- include decoded_feed
, wanted AS (
    SELECT * FROM first_copies
    WHERE num > (SELECT coalesce(max(num), 0) FROM raw_comics)
        OR num = (SELECT max(num) FROM identified)
)
-- include raw_after_load
