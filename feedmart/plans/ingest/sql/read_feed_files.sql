WITH
-- include decoded_feed
SELECT arrival_seq, try_cast(regexp_extract(num, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS num,
    title, safe_title, alt, img, transcript, link, news, year, month, day
FROM sent
