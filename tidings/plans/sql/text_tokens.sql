-- The tokens of each distinct text of a table called articles.
WITH split AS (
    SELECT text, regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+') AS runs
    FROM (SELECT DISTINCT concat_ws(' ', title, summary) AS text FROM articles)
), runs AS (
    SELECT text, generate_subscripts(runs, 1) - 1 AS pos, unnest(runs) AS run FROM split
), stripped AS (
    SELECT *, regexp_replace(run, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
           if(length(core) < 3, run, core) AS cased
    FROM runs
)
SELECT text, pos, run, cased, lower(replace(cased, chr(304), 'i' || chr(775))) AS token,
       regexp_matches(cased, '\p{Lu}') AND NOT regexp_matches(cased, '[\p{Ll}\p{Lt}]') AS is_upper
FROM stripped
