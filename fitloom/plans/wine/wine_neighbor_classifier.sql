-- The votes of the three nearest training samples, by comparing all pairs.
WITH points AS (
    SELECT sample_id, wine_style,
           ('0x' || md5('0:' || sample_id)[1:8])::BIGINT / 4294967296 < 0.25 AS is_held_out,
           [
               fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
               free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol
           ] AS point
    FROM wine_samples
), samples AS MATERIALIZED (
    FROM points WHERE wine_style IS NOT NULL AND len([x FOR x IN point IF isfinite(x)]) = 11
), nearest AS (
    SELECT own.sample_id,
           unnest(min({
               'distance': round(list_distance(own.point, other.point) ** 2, 8),
               'id': other.sample_id,
               'style': other.wine_style
           }, 3)) AS neighbor
    FROM samples own JOIN samples other ON own.is_held_out AND NOT other.is_held_out
    GROUP BY own.sample_id
), votes AS (
    SELECT sample_id, neighbor.style AS wine_style, count(*) AS n, min(neighbor).id AS nearest_id
    FROM nearest GROUP BY ALL
)
SELECT sample_id, wine_style, n / sum(n) OVER (PARTITION BY sample_id) AS vote_share, nearest_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY n DESC, wine_style) = 1 AS is_predicted
FROM votes
