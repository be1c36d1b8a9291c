-- The sentiment words of each distinct text of a table called articles.
WITH looked_up AS (
    SELECT text, pos, token, kind, value,
           if(is_upper AND NOT bool_and(is_upper) OVER (PARTITION BY text), 0.733::DOUBLE, 0) AS emphasis,
           min(pos) FILTER (token = 'but') OVER (PARTITION BY text) AS first_but,
           if(kind = 'modifier', value + emphasis, 0) AS push,
           if(kind = 'negator' OR (kind IS NULL AND contains(token, 'n''t')), -0.74::DOUBLE, 1) AS flip
    FROM {{text_tokens}} LEFT JOIN lexicon USING (token)
), in_context AS (
    SELECT *, lag(push, 1, 0) OVER words AS push1, lag(flip, 1, 1) OVER words AS flip1,
           lag(push, 2, 0) OVER words AS push2, lag(flip, 2, 1) OVER words AS flip2,
           lag(push, 3, 0) OVER words AS push3, lag(flip, 3, 1) OVER words AS flip3
    FROM looked_up
    WINDOW words AS (PARTITION BY text ORDER BY pos)
), stepped AS (
    SELECT *, value + sign(value) * emphasis AS v0,
           (v0 + if(v0 < 0, -1, 1) * push1) * flip1 AS v1,
           (v1 + if(v1 < 0, -1, 1) * push2 * 0.95) * flip2 AS v2,
           (v2 + if(v2 < 0, -1, 1) * push3 * 0.9) * flip3 AS v3
    FROM in_context WHERE kind = 'word'
)
SELECT text, pos, token, value,
       v3 * CASE WHEN pos < first_but THEN 0.5 WHEN pos > first_but THEN 1.5 ELSE 1 END AS valence
FROM stepped
