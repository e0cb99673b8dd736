-- Every series' least-squares line, extended by 30 days.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), used AS (
    SELECT *, sale_date - min(sale_date) OVER (PARTITION BY store_nbr, family) + 1 AS t
    FROM panel WHERE sales IS NOT NULL
), lines AS (
    SELECT store_nbr, family, max(sale_date) AS last_date, max(t) AS last_t,
           regr_intercept(sales, t) AS intercept, regr_slope(sales, t) AS slope
    FROM used GROUP BY ALL HAVING count(*) >= 2
)
SELECT store_nbr, family, last_date + step::INTEGER AS sale_date, intercept, slope,
       intercept + slope * (last_t + step) AS forecast
FROM (SELECT *, unnest(range(1, 31)) AS step FROM lines)
