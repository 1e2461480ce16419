-- uses: calls
SELECT day::DATE AS date_key,
       isodow(day)::TINYINT AS day_of_week,
       dayname(day) AS day_name,
       isodow(day) <= 5 AS is_weekday,
       week(day)::TINYINT AS iso_week,
       month(day)::TINYINT AS month_num,
       monthname(day) AS month_name,
       year(day)::SMALLINT AS year_num,
       strftime(day, '%Y-%m') AS year_month
FROM (
    SELECT unnest(generate_series(
        coalesce(min(call_date) - 30, DATE '2026-01-01'), coalesce(max(call_date) + 30, DATE '2026-12-31'), INTERVAL 1 DAY
    )) AS day
    FROM calls
)
