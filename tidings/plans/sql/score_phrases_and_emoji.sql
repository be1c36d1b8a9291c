-- The tokens of a phrase are glued together with a private character, and the lexicon gains the result.
WITH RECURSIVE phrases(phrase, kind, value) AS (
    VALUES ('set aside', 'word', -0.6), ('a deficit', 'word', -1.7), ('despite a deficit', 'word', 0.4),
           ('panic and loss', 'word', -3), ('panic and loss followed', 'word', -3.4), ('not bad', 'word', 1.2),
           ('very much', 'modifier', 0.293), ('kind of', 'modifier', -0.293), ('cannot be', 'negator', -0.74),
           ('whether or not', NULL, NULL)
), pieces AS (
    SELECT msg_partition, msg_offset, regexp_extract_all(
        concat_ws(' ', title, summary), '(?:💎🙌|[🚀📈📉🔥⚠💎])\x{FE0F}*|[^🚀📈📉🔥⚠💎]+'
    ) AS pieces, list_transform(pieces, lambda piece: MAP {
        '🚀': 'soars', '📈': 'gains', '📉': 'tumbles', '🔥': 'very strong', '⚠': 'risky', '💎': 'solid',
        '💎🙌': 'great optimism'
    }[replace(piece, chr(65039), '')]) AS meanings
    FROM {{decoded_messages}}
), spelt AS (
    SELECT msg_partition, msg_offset, len(list_filter(meanings, lambda words: words IS NOT NULL)) AS n_emoji,
           coalesce(array_to_string(
               list_transform(pieces, lambda piece, n: coalesce(' ' || meanings[n] || ' ', piece)), ''
           ), '') AS text
    FROM pieces
), tokens AS (
    WITH articles AS (SELECT text AS title, NULL AS summary FROM spelt)
    SELECT *, string_agg(token, ' ') OVER (
        PARTITION BY text ORDER BY pos ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) || ' ' AS ahead
    FROM {{text_tokens}}
), matches AS (
    SELECT text, pos, pos + max(len(string_split(phrase, ' '))) AS stop,
           row_number() OVER (PARTITION BY text ORDER BY pos) AS n
    FROM tokens JOIN phrases ON token = split_part(phrase, ' ', 1) AND starts_with(ahead, phrase || ' ')
    GROUP BY text, pos
), walk(text, n, pos, stop, is_taken) AS (
    SELECT text, n, pos, stop, true FROM matches WHERE n = 1
    UNION ALL
    SELECT walk.text, later.n, later.pos, if(later.pos >= walk.stop, later.stop, walk.stop), later.pos >= walk.stop
    FROM walk JOIN matches AS later ON later.text = walk.text AND later.n = walk.n + 1
), glued AS (
    SELECT tokens.text, coalesce(walk.pos, tokens.pos) AS first, count(walk.pos) > 0 AS is_phrase,
           if(is_phrase, string_agg(cased, chr(57344) ORDER BY tokens.pos)
                         || regexp_replace(string_agg(run), '[^!?]', '', 'g'), any_value(run)) AS written
    FROM tokens LEFT JOIN (FROM walk WHERE is_taken) AS walk
        ON walk.text = tokens.text AND tokens.pos >= walk.pos AND tokens.pos < walk.stop
    GROUP BY 1, 2
), rewritten AS (
    SELECT * EXCLUDE (text), NULL AS summary FROM spelt LEFT JOIN (
        SELECT text, string_agg(written, ' ' ORDER BY first) AS title, count(*) FILTER (is_phrase) AS n_joined
        FROM glued GROUP BY text
    ) USING (text)
), entries AS (
    FROM lexicon UNION ALL SELECT replace(phrase, ' ', chr(57344)), kind, value FROM phrases
)
SELECT msg_partition, msg_offset, n_emoji, coalesce(n_joined, 0) AS n_phrases, sentiment_score, sentiment
FROM (WITH lexicon AS (FROM entries), articles AS (FROM rewritten) SELECT * FROM {{scored_articles}})
