WITH
-- include decoded_feed
, latest AS (
    SELECT * FROM identified
    QUALIFY row_number() OVER (PARTITION BY num ORDER BY arrival_seq DESC) = 1
),
cells AS (
    SELECT num,
        unnest(['title', 'safe_title', 'img_url', 'alt_text', 'transcript', 'year', 'month', 'day'])
            AS column_name,
        unnest([r.title, r.safe_title, r.img_url, r.alt_text, r.transcript]
            || [r.year, r.month, r.day]::VARCHAR[]) AS stored_value,
        unnest([f.title, f.safe_title, f.img, f.alt, f.transcript]
            || [f.year, f.month, f.day]::VARCHAR[]) AS feed_value
    FROM raw_comics r JOIN latest f USING (num)
)
SELECT * FROM cells WHERE stored_value IS DISTINCT FROM feed_value
