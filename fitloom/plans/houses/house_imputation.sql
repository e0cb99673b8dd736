-- Gaps filled with training means, medians and modes.
WITH raw_numbers AS (
    SELECT house_id, dataset, unnest(range(16)) AS place,
           unnest([
               'lot_area', 'year_built', 'first_flr_sf', 'second_flr_sf', 'full_bath',
               'bedrooms', 'rooms', 'overall_grade', 'lot_frontage', 'garage_year',
               'basement_sf', 'latitude', 'longitude', 'median_income', 'population',
               'total_rooms'
           ]) AS column_name,
           unnest([
               lot_area, year_built, first_flr_sf, second_flr_sf, full_bath, bedrooms,
               rooms, overall_grade, lot_frontage, garage_year, basement_sf, latitude,
               longitude, median_income, population, total_rooms
           ]::DOUBLE[]) AS cell
    FROM houses
), numbers AS (
    SELECT * REPLACE (CASE WHEN isfinite(cell) THEN cell END AS cell) FROM raw_numbers
), texts AS (
    SELECT house_id, dataset, unnest(range(8)) AS place,
           unnest([
               'neighborhood', 'builder', 'zoning', 'house_style', 'roof', 'exterior',
               'kitchen_grade', 'garage_type'
           ]) AS column_name,
           unnest([
               neighborhood, builder, zoning, house_style, roof, exterior, kitchen_grade,
               garage_type
           ]) AS cell
    FROM houses
), centres AS (
    SELECT place, avg(cell) AS mean, median(cell) AS middle, count(*) > count(cell) AS has_gaps
    FROM numbers WHERE dataset = 'train' GROUP BY ALL
), modes AS (
    SELECT place, cell AS commonest FROM texts WHERE dataset = 'train' AND cell IS NOT NULL
    GROUP BY place, cell
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, cell) = 1
), filled_numbers AS (
    SELECT house_id, list(coalesce(cell, mean, 0) ORDER BY place) AS mean_filled,
           list(coalesce(cell, middle, 0) ORDER BY place) AS median_filled,
           list(column_name ORDER BY place) FILTER (cell IS NULL AND has_gaps) AS gaps
    FROM numbers LEFT JOIN centres USING (place) GROUP BY ALL
), filled_texts AS (
    SELECT house_id, list(coalesce(cell, commonest, 'NA') ORDER BY place) AS text_filled
    FROM texts LEFT JOIN modes USING (place) GROUP BY ALL
)
SELECT house_id, mean_filled, median_filled, text_filled, coalesce(gaps, []) AS was_missing
FROM filled_numbers JOIN filled_texts USING (house_id)
