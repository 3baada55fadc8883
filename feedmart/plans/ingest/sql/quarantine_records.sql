WITH
-- include decoded_feed
SELECT arrival_seq, num, reason, payload FROM first_copies WHERE reason IS NOT NULL
UNION
SELECT arrival_seq, num, reason, payload FROM judged WHERE num IS NULL
