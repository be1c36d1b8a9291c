WITH messages AS (SELECT *, concat_ws(' ', title, summary) AS text FROM {{decoded_messages}}),
words AS (
    SELECT msg_partition, msg_offset,
           unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z]+')) AS token
    FROM messages
), balances AS (
    SELECT msg_partition, msg_offset, sum(sign(value)) / count(*) AS balance
    FROM words JOIN lexicon USING (token) WHERE kind = 'word' GROUP BY ALL
)
SELECT msg_partition, msg_offset, coalesce(balance, 0)::FLOAT AS sentiment_score,
       CASE WHEN balance >= 0.05 THEN 'BULLISH' WHEN balance <= -0.05 THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment,
       balance IS NULL AND text <> '' AS failed
FROM messages LEFT JOIN balances USING (msg_partition, msg_offset)
