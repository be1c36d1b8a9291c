WITH daily AS (
    SELECT collected_at::DATE AS day, term, count(*) AS n_articles, avg(sentiment_score) AS avg_score
    FROM {{archived}} JOIN {{title_terms}} USING (title) WHERE collected_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(p.n_articles, 0) AS n_previous, (d.n_articles + 5) / (n_previous + 5) AS growth
    FROM daily d LEFT JOIN daily p ON p.term = d.term AND p.day = d.day - 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, n_articles DESC, term)::INT AS place,
       term, n_articles, n_previous, growth, avg_score
FROM compared
QUALIFY place <= 20
