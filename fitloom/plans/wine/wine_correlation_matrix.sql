-- Pairwise correlations over the rows that have both values.
WITH raw_cells AS (
    SELECT sample_id, unnest([
               'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar',
               'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'ph',
               'sulphates', 'alcohol', 'quality'
           ]) AS column_name,
           unnest([
               fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
               free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol,
               quality
           ]::DOUBLE[]) AS cell
    FROM wine_samples
), cells AS (
    SELECT * REPLACE (CASE WHEN isfinite(cell) THEN cell END AS cell) FROM raw_cells
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.cell + b.cell) AS n,
       nullif(corr(a.cell, b.cell), 'NaN') AS correlation
FROM cells a JOIN cells b USING (sample_id) GROUP BY ALL
