-- Confusion counts and rates of the bureau score at every whole percent.
WITH rated AS (
    SELECT *, approved = 1 AS truth FROM credit_applications
    WHERE approved IN (0, 1) AND bureau_score BETWEEN 0 AND 1
), decided AS (
    SELECT *, bureau_score > threshold_pct / 100 AS says
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM rated)
), counts AS (
    SELECT threshold_pct,
           count(*) FILTER (says AND truth) AS tp, count(*) FILTER (says AND NOT truth) AS fp,
           count(*) FILTER (NOT says AND NOT truth) AS tn,
           count(*) FILTER (NOT says AND truth) AS fn
    FROM decided GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM counts
