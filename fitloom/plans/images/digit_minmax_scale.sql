-- Digit pixels scaled by the training range of their position.
WITH cells AS (
    SELECT image_id, split_part(file_path, '/', 2) AS split,
           split_part(file_path, '/', 3)::INTEGER AS label, unnest(range(784)) AS place,
           unnest(pixels) AS pixel
    FROM image_files
    WHERE regexp_full_match(file_path, 'digits/(train|test)/[0-9]/[^/]*')
      AND height = 28 AND width = 28 AND channels = 1 AND len(pixels) = 784
      AND len([pixel FOR pixel IN pixels IF pixel BETWEEN 0 AND 255]) = 784
), limits AS (
    SELECT place, min(pixel) AS low, max(pixel) AS high FROM cells WHERE split = 'train' GROUP BY 1
)
SELECT image_id, split, label,
       list(coalesce((pixel - low) / nullif(high - low, 0), 0)::FLOAT ORDER BY place) AS scaled
FROM cells LEFT JOIN limits USING (place) GROUP BY ALL
