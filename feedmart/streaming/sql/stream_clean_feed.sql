WITH
-- include decoded_feed
SELECT arrival_seq, num, title, safe_title, alt, img, transcript, link, news, year, month, day
FROM cleaned
