-- Summary statistics of both sides of a shuffled 80/20 split.
WITH sides AS (
    SELECT *,
           if(row_number() OVER (ORDER BY md5('0:' || sample_id)[1:8], sample_id)
              <= round(0.8 * count(*) OVER ()), 'train', 'valid') AS split
    FROM wine_samples
), raw_cells AS (
    SELECT split, unnest([
               'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar',
               'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'ph',
               'sulphates', 'alcohol', 'quality'
           ]) AS column_name,
           unnest([
               fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
               free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol,
               quality
           ]::DOUBLE[]) AS cell
    FROM sides
), cells AS (
    SELECT * REPLACE (CASE WHEN isfinite(cell) THEN cell END AS cell) FROM raw_cells
)
SELECT split, column_name, count(*) AS n_rows,
       count(cell) AS n, avg(cell) AS mean, stddev_samp(cell) AS std, min(cell) AS min_value,
       quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50,
       quantile_cont(cell, 0.75) AS q75, max(cell) AS max_value
FROM cells GROUP BY ALL
