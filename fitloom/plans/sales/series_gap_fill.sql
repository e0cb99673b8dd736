-- Every series on an unbroken calendar through the forecast horizon.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), starts AS (
    SELECT store_nbr, family, min(sale_date) AS first_date, max(max(sale_date)) OVER () AS origin
    FROM panel GROUP BY store_nbr, family
), steps AS (
    SELECT *, unnest(generate_series(0, origin + 16 - first_date))::INTEGER AS time_step FROM starts
)
SELECT store_nbr, family, sale_date, time_step,
       CASE WHEN sale_date > origin THEN 'future' WHEN sales IS NULL THEN 'gap' ELSE 'observed' END
           AS status,
       CASE WHEN sale_date <= origin THEN coalesce(sales, 0) END AS sales
FROM (SELECT *, first_date + time_step AS sale_date FROM steps)
LEFT JOIN panel USING (store_nbr, family, sale_date)
