-- Visits under three kernels, wherever all the weeks are known.
WITH visits AS (
    SELECT DISTINCT region_id, week_start, flu_visits FROM flu_weeks WHERE flu_visits IS NOT NULL
), kernels(kernel, weights, divisor) AS (
    VALUES ('difference', [-1, 1], 1),
           ('average', [1, 1, 1, 1, 1], 5),
           ('spencer', [-3, -6, -5, 3, 21, 46, 67, 74, 67, 46, 21, 3, -5, -6, -3], 320)
), taps AS (
    SELECT kernel, len(weights) AS size, unnest(weights) / divisor AS weight,
           unnest(range(len(weights)))::INTEGER AS place
    FROM kernels
)
SELECT region_id, kernel, week_start - 7 * place AS week_start, sum(weight * flu_visits) AS filtered
FROM visits, taps GROUP BY 1, 2, 3 HAVING count(*) = max(size)
