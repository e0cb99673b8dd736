-- Nulls, levels and unseen test levels of every feature.
WITH numbers AS (
    SELECT dataset, unnest([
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
), texts AS (
    SELECT dataset, unnest([
               'neighborhood', 'builder', 'zoning', 'house_style', 'roof', 'exterior',
               'kitchen_grade', 'garage_type'
           ]) AS column_name,
           unnest([
               neighborhood, builder, zoning, house_style, roof, exterior, kitchen_grade,
               garage_type
           ]) AS cell
    FROM houses
), cells AS (
    SELECT dataset, column_name, 'numeric' AS kind,
           CASE WHEN isfinite(cell) THEN if(cell = 0, '0', cell::VARCHAR) END AS cell
    FROM numbers
    UNION ALL SELECT dataset, column_name, 'text', cell FROM texts
), counts AS (
    SELECT column_name, kind, count(*) FILTER (dataset = 'train' AND cell IS NULL) AS n_null,
           count(DISTINCT cell) FILTER (dataset = 'train') AS n_distinct,
           count(DISTINCT cell) FILTER (dataset IN ('train', 'test')) AS n_in_either
    FROM cells GROUP BY ALL
)
SELECT column_name, kind, n_null, n_distinct,
       CASE kind WHEN 'text' THEN n_in_either - n_distinct END AS n_unseen,
       n_null = 0 AS keep_complete, kind = 'numeric' OR n_distinct < 10 AS keep_one_hot,
       kind = 'numeric' OR n_in_either = n_distinct AS keep_ordinal
FROM counts
