-- The likeliest style of each held-out sample under independent normal measures.
WITH points AS (
    SELECT sample_id, wine_style,
           ('0x' || md5('0:' || sample_id)[1:8])::BIGINT / 4294967296 < 0.5 AS is_held_out,
           [
               fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
               free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol
           ] AS point
    FROM wine_samples
), samples AS MATERIALIZED (
    FROM points WHERE wine_style IS NOT NULL AND len([x FOR x IN point IF isfinite(x)]) = 11
), cells AS (
    SELECT sample_id, wine_style, is_held_out, unnest(range(11)) AS place, unnest(point) AS x
    FROM samples
), spreads AS (
    SELECT var_pop(x) AS overall FROM cells WHERE NOT is_held_out GROUP BY place
), normals AS (
    SELECT wine_style AS predicted, place, count(*) AS n, avg(x) AS mean,
           var_pop(x) + 1e-9 * (SELECT max(overall) FROM spreads) AS variance
    FROM cells WHERE NOT is_held_out GROUP BY wine_style, place
), scores AS (
    SELECT sample_id, wine_style, predicted,
           ln(max(n)) - sum(ln(variance) + (x - mean) ** 2 / variance) / 2 AS score
    FROM cells JOIN normals USING (place) WHERE is_held_out AND variance > 0 GROUP BY ALL
), relative AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY sample_id)) AS odds FROM scores
)
SELECT sample_id, wine_style, predicted, 1 / sum(odds) OVER (PARTITION BY sample_id) AS probability,
       predicted <> wine_style AS is_wrong
FROM relative QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, predicted) = 1
