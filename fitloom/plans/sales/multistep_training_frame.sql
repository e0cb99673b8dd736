-- Four lags beside 16 targets, wherever 20 days in a row are known.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), runs AS (
    SELECT store_nbr, family, sale_date, list(sales) OVER around AS run
    FROM panel WHERE sales IS NOT NULL
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY sale_date),
           around AS (series RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 15 DAYS FOLLOWING)
)
SELECT store_nbr, family, sale_date, run[4] AS lag_1, run[3] AS lag_2, run[2] AS lag_3,
       run[1] AS lag_4, run[5:20] AS targets
FROM runs WHERE len(run) = 20
