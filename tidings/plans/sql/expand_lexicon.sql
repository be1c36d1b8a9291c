WITH RECURSIVE uses AS MATERIALIZED (
    SELECT title, term, value AS fixed
    FROM {{title_terms}} LEFT JOIN lexicon ON token = term AND kind = 'word'
), spread(step, term, n_titles, valence) AS (
    SELECT 0, term, count(*), coalesce(min(fixed), 0) FROM uses GROUP BY term
    UNION ALL
    SELECT step + 1, term, count(*), coalesce(min(fixed), avg(tone))
    FROM (SELECT step, term, fixed, avg(valence) OVER (PARTITION BY title) AS tone
          FROM spread JOIN uses USING (term) WHERE step < 10)
    GROUP BY step, term
)
SELECT term, n_titles, valence FROM spread WHERE step = 10 AND term NOT IN (SELECT token FROM lexicon)
