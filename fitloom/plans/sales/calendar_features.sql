-- Trend, season, calendar and holiday features of past and requested days.
WITH days AS (
    SELECT store_nbr, family, sale_date, bool_and(requested) AS is_future
    FROM (
        SELECT store_nbr, family, sale_date, false AS requested FROM store_sales
        UNION ALL SELECT store_nbr, family, sale_date, true FROM forecast_requests
    ) GROUP BY ALL
), numbered AS (
    SELECT *, (sale_date - min(sale_date) OVER (PARTITION BY store_nbr, family) + 1)::INTEGER AS t
    FROM days
), calendar AS (
    SELECT holiday_date AS sale_date, list(DISTINCT description ORDER BY description) AS holidays
    FROM holiday_events WHERE locale IN ('National', 'Regional') AND description IS NOT NULL
    GROUP BY ALL
)
SELECT store_nbr, family, sale_date, is_future, t,
       (isodow(sale_date) - 1)::INTEGER AS day_of_week, week(sale_date)::INTEGER AS iso_week,
       dayofyear(sale_date)::INTEGER AS day_of_year, day(sale_date)::INTEGER AS day_of_month,
       month(sale_date)::INTEGER AS month_of_year, year(sale_date)::INTEGER AS calendar_year,
       dayofyear(sale_date) = 1 AS is_new_year,
       [((t - 1) % 7 = j)::INTEGER FOR j IN range(1, 7)] AS week_flags,
       flatten([
           [sin(2 * pi() * k * (t - 1) / 365.25), cos(2 * pi() * k * (t - 1) / 365.25)]
           FOR k IN range(1, 5)
       ]) AS waves,
       coalesce(holidays, []) AS holidays
FROM numbered LEFT JOIN calendar USING (sale_date)
