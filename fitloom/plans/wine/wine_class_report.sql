-- Precision, recall and F1 of claimed grades, per grade and on average.
WITH graded AS (
    SELECT quality AS true_class, expected_quality AS predicted_class FROM wine_samples
    WHERE quality IS NOT NULL AND expected_quality IS NOT NULL
), classes AS (
    SELECT true_class AS grade FROM graded UNION SELECT predicted_class FROM graded
), counts AS (
    SELECT grade, count(*) FILTER (true_class = grade) AS support,
           count(*) FILTER (predicted_class = grade) AS claims,
           count(*) FILTER (true_class = predicted_class) AS hits
    FROM classes JOIN graded ON grade IN (true_class, predicted_class) GROUP BY ALL
), scores AS (
    SELECT *, coalesce(hits / nullif(claims, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
)
SELECT grade::VARCHAR AS class_name, support, p AS precision, r AS recall, f AS f1 FROM scores
UNION ALL
SELECT 'macro', sum(support)::BIGINT, avg(p), avg(r), avg(f) FROM scores HAVING count(*) > 0
UNION ALL
SELECT 'weighted', sum(support)::BIGINT, weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support)
FROM scores HAVING count(*) > 0
UNION ALL
SELECT 'accuracy', n, share, share, share
FROM (SELECT sum(support)::BIGINT AS n, sum(hits) / sum(support) AS share FROM scores) WHERE n > 0
