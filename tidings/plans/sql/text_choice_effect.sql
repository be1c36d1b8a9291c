WITH published AS {{first_sightings}},
articles AS (
    SELECT id, title, 'standard' AS variant, substr(summary, 1, 500) AS summary FROM published
    UNION ALL SELECT id, title, 'title_only', NULL FROM published
    UNION ALL SELECT id, title, 'uncut', summary FROM published
    UNION ALL
    SELECT id, title, 'no_markup', substr(regexp_replace(summary, '<[A-Za-z/][^>]*>', ' ', 'g'), 1, 500)
    FROM published
), labelled AS {{scored_articles}}
SELECT v.variant, s.sentiment AS standard_sentiment, v.sentiment AS variant_sentiment, count(*) AS n_articles
FROM labelled s JOIN labelled v ON s.id = v.id AND s.variant = 'standard' AND v.variant <> 'standard'
GROUP BY ALL
