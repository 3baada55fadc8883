-- The names of the 36 checks.
SELECT model, check_name, unnest(column_names) AS column_name
FROM (VALUES
    ('staging', 'unique', ['comic_id']),
    ('staging', 'not_null', ['comic_id', 'title']),
    ('dim_comics', 'unique', ['comic_id']),
    ('dim_comics', 'not_null',
        ['comic_id', 'title', 'published_date', 'title_letter_count', 'inserted_at']),
    ('dim_comics', 'not_future', ['published_date']),
    ('dim_date', 'unique', ['date_key', 'published_date']),
    ('dim_date', 'not_null',
        ['date_key', 'published_date', 'published_year', 'published_month', 'published_day',
         'day_of_week', 'quarter', 'day_name', 'day_of_year', 'is_weekend']),
    ('dim_date', 'accepted_values', ['quarter', 'is_weekend']),
    ('fact', 'unique', ['fact_id']),
    ('fact', 'not_null', ['fact_id', 'comic_id', 'date_key', 'cost_euros', 'views', 'reviews']),
    ('fact', 'relationships', ['comic_id', 'date_key']),
    ('fact', 'reconciles', ['cost_euros']),
    ('fact', 'in_range', ['reviews', 'views'])
) AS checks (model, check_name, column_names)
