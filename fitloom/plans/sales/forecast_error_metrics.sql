-- Errors of repeating yesterday's and last week's sales.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), scored AS (
    SELECT baseline, today.family, today.sales - earlier.sales AS miss,
           ln(1 + greatest(today.sales, 0)) - ln(1 + greatest(earlier.sales, 0)) AS log_miss
    FROM (
        SELECT *, unnest(['previous_day', 'previous_week']) AS baseline, unnest([1, 7]) AS back
        FROM panel
    ) today
    JOIN panel earlier
      ON earlier.store_nbr = today.store_nbr AND earlier.family = today.family
     AND earlier.sale_date = today.sale_date - today.back
    WHERE today.sales IS NOT NULL AND earlier.sales IS NOT NULL
)
SELECT baseline, grouping(family) = 1 AS is_total, coalesce(family, '*') AS family, count(*) AS n,
       avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
       sqrt(avg(log_miss * log_miss)) AS rmsle
FROM scored GROUP BY GROUPING SETS ((baseline, family), (baseline))
