-- A soft-thresholded line per family plus the residuals of the five nearest days.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), days AS (
    SELECT family, sale_date, sale_date - DATE '2017-01-01' AS t,
           CASE WHEN sale_date <= DATE '2017-07-01' THEN 'train' ELSE 'valid' END AS split,
           avg(sales) AS mean_sales, avg(coalesce(onpromotion, 0)) AS promotion
    FROM panel WHERE sales IS NOT NULL AND year(sale_date) = 2017 GROUP BY ALL
), lines AS (
    SELECT family, row_number() OVER (ORDER BY family) AS code, avg(t) AS centre,
           avg(mean_sales) AS level,
           sign(covar_pop(mean_sales, t)) * greatest(abs(covar_pop(mean_sales, t)) - 0.5, 0)
               / (var_pop(t) + 0.5) AS slope
    FROM days WHERE split = 'train' GROUP BY family
), trended AS MATERIALIZED (
    SELECT *, level + slope * (t - centre) AS trend, day(sale_date) AS day_no
    FROM days JOIN lines USING (family)
)
SELECT own.family, own.sale_date, own.split, own.mean_sales, own.trend,
       greatest(0, own.trend + list_avg(min_by(
           other.mean_sales - other.trend,
           (round((own.promotion - other.promotion) ** 2 + (own.code - other.code) ** 2
                  + (own.day_no - other.day_no) ** 2, 6), other.sale_date, other.code),
           5))) AS prediction
FROM trended own JOIN trended other ON other.split = 'train'
GROUP BY own.family, own.sale_date, own.split, own.mean_sales, own.trend
