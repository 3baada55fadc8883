WITH
-- include decoded_feed
, wanted AS (
    SELECT * FROM judged
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY num ORDER BY arrival_seq) = 1
)
-- include raw_after_load
