-- One row per day with a cell for every family.
WITH panel AS (
    SELECT store_nbr, family, sale_date, onpromotion,
           CASE WHEN isfinite(sales) THEN sales::DOUBLE END AS sales
    FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
), means AS (
    SELECT sale_date, family, avg(sales) AS sales, avg(onpromotion) AS promotion
    FROM panel GROUP BY ALL
), cells AS (
    SELECT sale_date, unnest((SELECT list(DISTINCT family) FROM means)) AS family
    FROM (SELECT DISTINCT sale_date FROM means)
)
SELECT sale_date, list(family ORDER BY family) AS families,
       list(sales ORDER BY family) AS mean_sales, list(promotion ORDER BY family) AS mean_promotion
FROM cells LEFT JOIN means USING (sale_date, family) GROUP BY ALL
