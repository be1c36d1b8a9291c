SELECT *, collected_at::DATE AS day, count(*) OVER (PARTITION BY id) AS n_copies
FROM {{archived}}
WHERE id IS NOT NULL AND collected_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY collected_at, source NULLS LAST, title NULLS LAST, sentiment_score, sentiment) = 1
