WITH edited AS {{apply_lexicon_edits}}
SELECT msg_partition, msg_offset, o.id, o.sentiment_score AS old_score, n.sentiment_score AS new_score,
       o.sentiment AS old_sentiment, n.sentiment AS new_sentiment, o.sentiment <> n.sentiment AS label_changed
FROM {{scored_messages}} o
JOIN (WITH lexicon AS (SELECT * FROM edited) SELECT * FROM {{scored_messages}}) n
    USING (msg_partition, msg_offset)
WHERE o.score <> n.score
