WITH articles AS {{decoded_messages}},
uses AS (
    SELECT token, valence, (msg_partition, msg_offset) AS message
    FROM articles JOIN {{text_valences}} ON text = concat_ws(' ', title, summary)
)
SELECT token, count(valence) AS n_uses, count(DISTINCT message) AS n_messages,
       count(*) FILTER (sign(valence) = -sign(value)) AS n_reversed,
       coalesce(sum(valence) FILTER (valence > 0), 0) AS positive_total,
       coalesce(sum(valence) FILTER (valence < 0), 0) AS negative_total
FROM lexicon LEFT JOIN uses USING (token)
WHERE kind = 'word'
GROUP BY token
