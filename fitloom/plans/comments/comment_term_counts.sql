-- Counts of the terms that occur in rated comments.
WITH occurrences AS (
    SELECT comment_id, toxicity,
           unnest(regexp_extract_all(lower(comment_text), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT DISTINCT * FROM forum_comments)
), vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index
    FROM occurrences WHERE isfinite(toxicity) GROUP BY term
)
SELECT comment_id, term, term_index, count(*) AS n
FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL
