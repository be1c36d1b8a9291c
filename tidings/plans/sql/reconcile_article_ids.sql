SELECT id, coalesce(s.n, 0) AS n_sent, coalesce(t.n, 0) AS n_on_topic, coalesce(a.n, 0) AS n_archived,
       CASE WHEN a.n > 1 THEN 'doubled' WHEN a.n = 1 THEN 'archived'
            WHEN t.n > 0 THEN 'pending' ELSE 'lost' END AS status
FROM (SELECT id, count(*) AS n FROM published_ids GROUP BY id) s
FULL JOIN (SELECT id, count(*) AS n FROM {{decoded_messages}} GROUP BY id) t USING (id)
FULL JOIN (SELECT id, count(*) AS n FROM sentiment_archive GROUP BY id) a USING (id)
WHERE id IS NOT NULL
