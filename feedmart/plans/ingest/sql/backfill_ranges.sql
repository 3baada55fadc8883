WITH
-- include decoded_feed
, wanted AS (
    SELECT * FROM first_copies
    WHERE EXISTS (
        SELECT 1 FROM backfill_requests WHERE num BETWEEN start_num AND coalesce(end_num, num)
    )
)
-- include raw_after_load
