WITH
-- include decoded_feed
, wanted AS (SELECT * FROM first_copies)
-- include raw_after_load
