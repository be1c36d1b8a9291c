WITH judged AS (
    SELECT rating_id, relevant,
           lower(replace(concat(title, ' ', summary), chr(304), 'i' || chr(775))) AS searched
    FROM rated_articles WHERE relevant IS NOT NULL
), hits AS (
    SELECT keyword, relevant, count(*) OVER (PARTITION BY rating_id) = 1 AS is_sole
    FROM judged JOIN {{keywords}} ON contains(searched, keyword)
)
SELECT keyword, count(relevant) AS n_judged, avg(relevant::INT) AS share_relevant,
       count(*) FILTER (is_sole AND relevant) AS n_relevant_lost,
       count(*) FILTER (is_sole AND NOT relevant) AS n_irrelevant_saved
FROM {{keywords}} LEFT JOIN hits USING (keyword)
GROUP BY keyword
