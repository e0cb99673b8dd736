-- Quality of the bureau score in every subgroup.
WITH rated AS (
    SELECT *, approved = 1 AS truth FROM credit_applications
    WHERE approved IN (0, 1) AND bureau_score BETWEEN 0 AND 1
), members AS (
    SELECT truth, bureau_score, bureau_score > 0.5 AS says,
           least(greatest(bureau_score, 1e-7), 1 - 1e-7) AS clipped,
           unnest(['all', 'applicant_group', 'children', 'owns_car', 'owns_home']) AS category,
           unnest(['all'] || [
               coalesce(cell::VARCHAR, 'missing')
               FOR cell IN [applicant_group, children, owns_car, owns_home]
           ]) AS subgroup
    FROM rated
), counts AS (
    SELECT category, subgroup,
           count(*) FILTER (says AND truth) AS tp, count(*) FILTER (says AND NOT truth) AS fp,
           count(*) FILTER (NOT says AND NOT truth) AS tn,
           count(*) FILTER (NOT says AND truth) AS fn,
           avg(-ln(if(truth, clipped, 1 - clipped))) AS log_loss
    FROM members GROUP BY ALL
), curve AS (
    SELECT category, subgroup, threshold,
           avg((bureau_score > threshold)::INTEGER) FILTER (truth) AS hit_rate,
           avg((bureau_score > threshold)::INTEGER) FILTER (NOT truth) AS alarm_rate
    FROM (
        SELECT *, unnest([-1e-7] || [i / 199 FOR i IN range(1, 199)] || [1 + 1e-7]) AS threshold
        FROM members
    ) GROUP BY ALL
), strips AS (
    SELECT category, subgroup,
           (alarm_rate - lead(alarm_rate) OVER rising) * (hit_rate + lead(hit_rate) OVER rising) / 2
               AS area
    FROM curve WINDOW rising AS (PARTITION BY category, subgroup ORDER BY threshold)
), areas AS (
    SELECT category, subgroup, sum(area) AS auc FROM strips GROUP BY ALL
)
SELECT category, subgroup, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, log_loss, auc
FROM counts JOIN areas USING (category, subgroup)
