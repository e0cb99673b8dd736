-- Each family's mean sales by place in the week and in the year.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
)
SELECT family, 'week' AS season, week(sale_date)::INTEGER AS cycle_no,
       (isodow(sale_date) - 1)::INTEGER AS day_no, count(*) AS n, avg(sales) AS mean_sales
FROM panel WHERE sales IS NOT NULL GROUP BY ALL
UNION ALL
SELECT family, 'year', year(sale_date)::INTEGER, dayofyear(sale_date)::INTEGER, count(*), avg(sales)
FROM panel WHERE sales IS NOT NULL GROUP BY ALL
