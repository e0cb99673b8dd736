-- Target, lag and promotion blocks, side by side on every day that any of them has.
WITH panel AS (
    SELECT * FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), planned AS (
    SELECT * FROM forecast_requests
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), target AS (
    SELECT store_nbr, family, sale_date, sales::DOUBLE AS sales FROM panel WHERE isfinite(sales)
), promotions AS (
    SELECT store_nbr, family, sale_date, coalesce(panel.onpromotion, planned.onpromotion) AS n
    FROM panel FULL JOIN planned USING (store_nbr, family, sale_date)
    WHERE coalesce(panel.onpromotion, planned.onpromotion) IS NOT NULL
), joined AS (
    SELECT * FROM target
    FULL JOIN (SELECT store_nbr, family, sale_date + 1 AS sale_date, sales AS lag_1 FROM target)
        AS lagged USING (store_nbr, family, sale_date)
    FULL JOIN (SELECT store_nbr, family, sale_date + 1 AS sale_date, n AS promo_lag_1 FROM promotions)
        AS yesterday USING (store_nbr, family, sale_date)
    FULL JOIN (SELECT store_nbr, family, sale_date, n AS onpromotion FROM promotions)
        AS today USING (store_nbr, family, sale_date)
    FULL JOIN (SELECT store_nbr, family, sale_date - 1 AS sale_date, n AS promo_lead_1 FROM promotions)
        AS tomorrow USING (store_nbr, family, sale_date)
)
SELECT store_nbr, family, sale_date, sales, lag_1, promo_lag_1, onpromotion, promo_lead_1,
       string_split(concat_ws(
           ',',
           CASE WHEN sales IS NOT NULL THEN 'target' END,
           CASE WHEN lag_1 IS NOT NULL THEN 'lags' END,
           CASE WHEN coalesce(promo_lag_1, onpromotion, promo_lead_1) IS NOT NULL THEN 'promotion' END
       ), ',') AS blocks,
       sales + lag_1 + promo_lag_1 + onpromotion + promo_lead_1 IS NOT NULL AS is_training
FROM joined
