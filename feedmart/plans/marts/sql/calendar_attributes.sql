strftime(published_date, '%Y%m%d') AS date_key,
published_date,
year(published_date)::INT AS published_year,
month(published_date)::INT AS published_month,
day(published_date)::INT AS published_day,
dayofweek(published_date)::INT AS day_of_week,
format('Q{}', quarter(published_date)) AS quarter,
dayname(published_date) AS day_name,
dayofyear(published_date)::INT AS day_of_year,
coalesce(isodow(published_date) >= 6, false) AS is_weekend
