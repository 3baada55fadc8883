-- Common table expressions: each response's outcome, and its record as sent, cleaned and judged.
responses AS (
    SELECT *,
        coalesce(http_status < 400 AND CASE WHEN json_valid(payload)
            THEN json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0
        END, false) AS succeeded
    FROM feed_landing
),
sent AS (
    SELECT arrival_seq, requested_num, fetched_at, payload,
        body ->> 'num' AS num, body ->> 'title' AS title, body ->> 'safe_title' AS safe_title,
        body ->> 'alt' AS alt, body ->> 'img' AS img, body ->> 'transcript' AS transcript,
        body ->> 'link' AS link, body ->> 'news' AS news,
        body ->> 'year' AS year, body ->> 'month' AS month, body ->> 'day' AS day
    FROM (SELECT *, CASE WHEN succeeded THEN payload END AS body FROM responses)
    WHERE succeeded
),
cleaned AS (
    SELECT arrival_seq, requested_num, fetched_at, payload, img,
        try_cast(regexp_extract(num, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS num,
        try_cast(regexp_extract(COLUMNS(['year', 'month', 'day']), '^\s*([+-]?\d+)\s*$', 1) AS INT),
        nullif(regexp_replace(COLUMNS(['title', 'safe_title', 'alt', 'transcript', 'link', 'news']),
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '')
    FROM sent
),
judged AS (
    SELECT * REPLACE (CASE WHEN num > 0 THEN num END AS num),
        CASE
            WHEN num IS NULL OR num <= 0 THEN 'bad_key'
            WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'bad_date_part'
            WHEN year NOT BETWEEN 1 AND 9999 OR try(make_date(year, month, day)) IS NULL
                THEN 'impossible_date'
            WHEN length(title) > 255 OR length(safe_title) > 255 THEN 'title_too_long'
        END AS reason
    FROM cleaned
),
identified AS (SELECT * FROM judged WHERE num IS NOT NULL),
first_copies AS (
    SELECT * FROM identified QUALIFY row_number() OVER (PARTITION BY num ORDER BY arrival_seq) = 1
)
