WITH articles AS (SELECT * FROM rated_articles)
SELECT rating_id, pos, token, valence
FROM articles JOIN {{text_valences}} ON text = concat_ws(' ', title, summary)
