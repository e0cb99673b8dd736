-- Average daily sales with a line in time and a line in the previous day.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), daily AS (
    SELECT sale_date, avg(sales) AS average_sales FROM panel WHERE sales IS NOT NULL GROUP BY ALL
), regressors AS (
    SELECT today.*, (today.sale_date - min(today.sale_date) OVER ())::INTEGER AS time_step,
           yesterday.average_sales AS lag_1
    FROM daily today LEFT JOIN daily yesterday ON yesterday.sale_date = today.sale_date - 1
), fits AS (
    SELECT *,
           regr_intercept(average_sales, time_step) OVER ()
               + regr_slope(average_sales, time_step) OVER () * time_step AS time_fit,
           regr_intercept(average_sales, lag_1) OVER ()
               + regr_slope(average_sales, lag_1) OVER () * lag_1 AS lag_fit
    FROM regressors
)
SELECT * REPLACE (nullif(time_fit, 'NaN') AS time_fit, nullif(lag_fit, 'NaN') AS lag_fit) FROM fits
