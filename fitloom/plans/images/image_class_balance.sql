-- Class counts and shares per collection and split.
WITH files AS (
    SELECT parts[1] AS collection, parts[2] AS split, parts[3] AS class_name
    FROM (SELECT split(file_path, '/') AS parts FROM image_files) WHERE len(parts) = 4
), classes AS (
    SELECT collection, class_name, count(*) FILTER (split = 'train') AS n_train
    FROM files GROUP BY ALL
), ranked AS (
    SELECT *, (count(*) OVER (PARTITION BY collection))::INTEGER AS n_classes,
           row_number() OVER (PARTITION BY collection ORDER BY n_train DESC, class_name) = 1
               AND n_train > 0 AS is_baseline
    FROM classes
)
SELECT collection, split, class_name, coalesce(n, 0) AS n, coalesce(n, 0) / total AS share,
       n_classes, is_baseline
FROM (SELECT collection, split, count(*) AS total FROM files GROUP BY ALL)
JOIN ranked USING (collection)
LEFT JOIN (SELECT *, count(*) AS n FROM files GROUP BY ALL) USING (collection, split, class_name)
