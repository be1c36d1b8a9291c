SELECT rating_id, sentiment_score, sentiment FROM {{scored_ratings}}
