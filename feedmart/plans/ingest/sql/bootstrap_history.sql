WITH
-- include decoded_feed
SELECT num, title, safe_title, img AS img_url, alt AS alt_text, transcript, year, month, day,
    TIMESTAMP '2025-01-01' AS inserted_at
FROM first_copies
WHERE reason IS NULL
