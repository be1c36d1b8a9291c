WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n_alone
    FROM (SELECT *, row_number() OVER () AS row_no FROM sentiment_archive) JOIN {{title_symbols}} USING (title)
), articles AS MATERIALIZED (SELECT * FROM named)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_articles,
       count(*) * (SELECT count(DISTINCT row_no) FROM articles) / (a.n_alone * b.n_alone) AS lift,
       avg(a.sentiment_score) AS avg_score
FROM articles a JOIN articles b ON a.row_no = b.row_no AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.n_alone, b.n_alone
