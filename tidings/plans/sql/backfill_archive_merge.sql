WITH incoming AS (
    SELECT * FROM {{scored_messages}}
    WHERE id IS NOT NULL AND collected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at, msg_partition, msg_offset) = 1
)
SELECT coalesce(t.id, m.id) AS id, if(t.id IS NULL, m.title, t.title) AS title,
       if(t.id IS NULL, m.source, t.source) AS source, coalesce(m.sentiment, t.sentiment) AS sentiment,
       coalesce(m.sentiment_score, t.sentiment_score) AS sentiment_score,
       coalesce(t.collected_at, m.collected_at) AS collected_at,
       CASE WHEN t.id IS NULL THEN 'inserted' WHEN m.id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM {{compact_archive}} t FULL JOIN incoming m ON t.id = m.id
