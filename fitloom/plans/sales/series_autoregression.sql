-- Every series' least-squares line of sales on the previous day's sales.
WITH panel AS (
    SELECT store_nbr, family, sale_date, CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), pairs AS (
    FROM panel
    JOIN (SELECT store_nbr, family, sale_date + 1 AS sale_date, sales AS lag_1 FROM panel)
    USING (store_nbr, family, sale_date)
    WHERE sales IS NOT NULL AND lag_1 IS NOT NULL
), lines AS (
    SELECT store_nbr, family, regr_intercept(sales, lag_1) AS intercept,
           regr_slope(sales, lag_1) AS weight
    FROM pairs GROUP BY ALL HAVING min(lag_1) < max(lag_1)
)
SELECT store_nbr, family, count(*) AS n_pairs, intercept, weight,
       avg((sales - intercept - weight * lag_1) ** 2) AS train_mse
FROM pairs JOIN lines USING (store_nbr, family) GROUP BY ALL
