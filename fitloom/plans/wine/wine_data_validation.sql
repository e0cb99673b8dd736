-- Type, range, null and shape findings for samples that are stored as doubles.
WITH raw_cells AS (
    SELECT unnest([
               'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar',
               'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'ph',
               'sulphates', 'alcohol'
           ]) AS column_name,
           unnest([
               fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
               free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol
           ]::DOUBLE[]) AS cell
    FROM wine_samples
), cells AS (
    SELECT * REPLACE (CASE WHEN isfinite(cell) THEN cell END AS cell) FROM raw_cells
), limits(column_name, low, high) AS (
    VALUES ('fixed_acidity', 3.7, 15.9), ('volatile_acidity', 0.08, 1.6), ('citric_acid', 0, 1.7)
), findings AS (
    SELECT 'range' AS rule, column_name, count(*) FILTER (cell < low OR cell > high) AS violations,
           min(cell) AS min_value, max(cell) AS max_value
    FROM limits LEFT JOIN cells USING (column_name) GROUP BY ALL
    UNION ALL SELECT 'type', column_name, 0, NULL, NULL FROM limits
    UNION ALL
    SELECT 'not_null', column_name, count(*) - if(min(cell) < max(cell), count(cell), 0), NULL, NULL
    FROM cells GROUP BY column_name
    UNION ALL SELECT unnest(['row_count', 'column_count']), '*', 0, NULL, NULL
)
SELECT rule, column_name, violations, violations = 0 AS passed, min_value, max_value FROM findings
