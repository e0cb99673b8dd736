-- Declared encodings of the complete records.
WITH split_lines AS (
    SELECT line_id, dataset,
           [nullif(nullif(trim(cell, e' \t'), ''), '?') FOR cell IN split(raw_line, ',')] AS cells
    FROM census_lines
    WHERE NOT (dataset = 'test' AND line_no = 1) AND trim(raw_line, e' \t') <> ''
), judged AS (
    SELECT *,
           CASE WHEN len(cells) <> 15 THEN 'bad_width'
                WHEN list_bool_or([
                    NOT regexp_full_match(cells[i], '-?[0-9]{1,18}') FOR i IN [1, 3, 5, 11, 12, 13]
                ]) THEN 'bad_number'
                WHEN list_count(cells) < 15 THEN 'incomplete'
                ELSE 'ok' END AS status
    FROM split_lines
)
SELECT line_id,
       len([
           edge FOR edge IN [18, 25, 30, 35, 40, 45, 50, 55, 60, 65] IF edge <= cells[1]::BIGINT
       ])::INTEGER AS age_bucket,
       [(cells[10] = entry)::INTEGER FOR entry IN ['Female', 'Male']] AS gender_flags,
       [
           (cells[8] = entry)::INTEGER FOR entry
           IN ['Husband', 'Not-in-family', 'Wife', 'Own-child', 'Unmarried', 'Other-relative']
       ] AS relationship_flags,
       cells[7] AS occupation, cells[14] AS native_country,
       (('0x' || md5(cells[7])[1:8])::BIGINT % 1000)::INTEGER AS occupation_bucket,
       (('0x' || md5(cells[14])[1:8])::BIGINT % 1000)::INTEGER AS country_bucket
FROM judged WHERE status = 'ok'
