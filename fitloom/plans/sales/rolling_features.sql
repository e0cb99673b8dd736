-- Trailing statistics of sales, and centred and leading promotions.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
)
SELECT store_nbr, family, sale_date,
       CASE WHEN count(sales) OVER past_7 = 7 THEN avg(sales) OVER past_7 END AS mean_7,
       CASE WHEN count(sales) OVER past_7 = 7 THEN stddev_samp(sales) OVER past_7 END AS std_7,
       CASE WHEN count(sales) OVER past_7 = 7 THEN min(sales) OVER past_7 END AS min_7,
       CASE WHEN count(sales) OVER past_7 = 7 THEN max(sales) OVER past_7 END AS max_7,
       CASE WHEN count(sales) OVER past_14 = 14 THEN median(sales) OVER past_14 END AS median_14,
       CASE WHEN count(onpromotion) OVER around = 7 THEN sum(onpromotion) OVER around END::BIGINT
           AS promo_7,
       max(onpromotion) OVER tomorrow AS promo_lead_1
FROM panel
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY sale_date),
       past_7 AS (series RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING),
       past_14 AS (series RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING),
       around AS (series RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING),
       tomorrow AS (series RANGE BETWEEN INTERVAL 1 DAYS FOLLOWING AND INTERVAL 1 DAYS FOLLOWING)
