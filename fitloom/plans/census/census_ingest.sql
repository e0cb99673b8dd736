-- Every census line with its verdict and typed fields.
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
SELECT line_id, dataset, status,
       fields[1]::BIGINT AS age, fields[2] AS workclass, fields[3]::BIGINT AS fnlwgt,
       fields[4] AS education, fields[5]::BIGINT AS education_num,
       fields[6] AS marital_status, fields[7] AS occupation, fields[8] AS relationship,
       fields[9] AS race, fields[10] AS gender, fields[11]::BIGINT AS capital_gain,
       fields[12]::BIGINT AS capital_loss, fields[13]::BIGINT AS hours_per_week,
       fields[14] AS native_country, fields[15] AS income_bracket,
       (fields[15] = '>50K')::INTEGER AS label
FROM (SELECT *, CASE WHEN status NOT LIKE 'bad%' THEN cells END AS fields FROM judged)
