WITH
-- include decoded_feed
SELECT num, title, safe_title, alt, img, transcript, link, news, year, month, day
FROM first_copies
