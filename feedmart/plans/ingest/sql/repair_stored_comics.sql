WITH
-- include decoded_feed
, first_valid AS (
    SELECT * FROM judged
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY num ORDER BY arrival_seq) = 1
),
stored AS (
    SELECT *, num IN (SELECT num FROM first_valid) AS sourced,
        try(make_date(year, month, day)) IS NULL OR year NOT BETWEEN 1 AND 9999 AS undated
    FROM raw_comics
),
mended AS (
    SELECT s.num,
        if(sourced AND s.title IN ('None', 'nan'), v.title, s.title) AS title,
        if(sourced AND s.safe_title IN ('None', 'nan'), v.safe_title, s.safe_title) AS safe_title,
        s.img_url,
        if(sourced AND s.alt_text IN ('None', 'nan'), v.alt, s.alt_text) AS alt_text,
        if(sourced AND s.transcript IN ('None', 'nan'), v.transcript, s.transcript) AS transcript,
        if(sourced AND undated, v.year, s.year) AS year,
        if(sourced AND undated, v.month, s.month) AS month,
        if(sourced AND undated, v.day, s.day) AS day,
        s.inserted_at
    FROM stored AS s LEFT JOIN first_valid AS v USING (num)
)
SELECT m.*,
    [m.title, m.safe_title, m.alt_text, m.transcript]
        IS DISTINCT FROM [r.title, r.safe_title, r.alt_text, r.transcript] AS text_repaired,
    [m.year, m.month, m.day] IS DISTINCT FROM [r.year, r.month, r.day] AS date_repaired
FROM mended AS m JOIN raw_comics AS r USING (num)
