-- Sorted and first-seen codes of every text cell.
WITH texts AS (
    SELECT house_id, dataset, unnest([
               'neighborhood', 'builder', 'zoning', 'house_style', 'roof', 'exterior',
               'kitchen_grade', 'garage_type'
           ]) AS column_name,
           unnest([
               neighborhood, builder, zoning, house_style, roof, exterior, kitchen_grade,
               garage_type
           ]) AS cell
    FROM houses
), codes AS (
    SELECT column_name, cell,
           row_number() OVER (PARTITION BY column_name ORDER BY cell) - 1 AS by_text,
           row_number() OVER (PARTITION BY column_name ORDER BY min(house_id)) - 1 AS by_house
    FROM texts WHERE dataset = 'train' AND cell IS NOT NULL GROUP BY column_name, cell
)
SELECT house_id, column_name, cell AS category, if(cell IS NULL, -1, by_text) AS sorted_code,
       if(cell IS NULL, -1, by_house) AS first_seen_code
FROM texts LEFT JOIN codes USING (column_name, cell)
