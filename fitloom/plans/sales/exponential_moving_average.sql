-- The mean of earlier sales. Weights count from the latest value, so none underflows.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), days AS (
    SELECT *, max(sale_date) FILTER (sales IS NOT NULL) OVER past AS latest
    FROM panel
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY sale_date),
           past AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT days.store_nbr, days.family, days.sale_date,
       sum(earlier.sales * pow(0.75, latest - earlier.sale_date))
           / sum(pow(0.75, latest - earlier.sale_date)) AS weighted_mean
FROM days
LEFT JOIN (FROM panel WHERE sales IS NOT NULL) earlier
  ON earlier.store_nbr = days.store_nbr AND earlier.family = days.family
 AND earlier.sale_date < days.sale_date
GROUP BY ALL
