-- The full matrix of panel grades against claimed grades.
WITH graded AS (
    SELECT quality AS true_class, expected_quality AS predicted_class FROM wine_samples
    WHERE quality IS NOT NULL AND expected_quality IS NOT NULL
), classes AS (
    SELECT true_class AS grade FROM graded UNION SELECT predicted_class FROM graded
), counts AS (
    SELECT a.grade AS true_class, b.grade AS predicted_class, count(graded.true_class) AS n
    FROM classes a CROSS JOIN classes b
    LEFT JOIN graded ON graded.true_class = a.grade AND graded.predicted_class = b.grade
    GROUP BY ALL
)
SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY true_class), 0), 0) AS share_of_true,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY predicted_class), 0), 0) AS share_of_predicted,
       n / sum(n) OVER () AS share_of_all
FROM counts
