-- Centred moving averages over calendar days.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
)
SELECT store_nbr, family, sale_date,
       CASE WHEN count(sales) OVER days_365 >= 183 THEN avg(sales) OVER days_365 END AS mean_365,
       CASE WHEN count(sales) OVER days_12 >= 6 THEN avg(sales) OVER days_12 END AS mean_12,
       CASE WHEN count(sales) OVER days_7 = 7 THEN avg(sales) OVER days_7 END AS mean_7
FROM panel
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY sale_date),
       days_365 AS (series RANGE BETWEEN INTERVAL 182 DAYS PRECEDING AND INTERVAL 182 DAYS FOLLOWING),
       days_12 AS (series RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND INTERVAL 5 DAYS FOLLOWING),
       days_7 AS (series RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING)
