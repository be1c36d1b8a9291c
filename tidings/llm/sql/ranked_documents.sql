WITH texts AS (
    SELECT true AS is_item, item_id AS id, item_id AS doc, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, row_number() OVER (), text FROM documents
), counts AS MATERIALIZED (
    SELECT is_item, id, doc, term, count(*) AS tf
    FROM (
        SELECT is_item, id, doc, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, doc, term, tf, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY doc) AS length, count(DISTINCT doc) OVER () AS n_docs,
           sum(tf) OVER () AS n_terms
    FROM counts WHERE NOT is_item
), scores AS (
    SELECT item_id, doc, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_docs // n_terms)))
    )::BIGINT AS score
    FROM postings JOIN (SELECT id AS item_id, term FROM counts WHERE is_item) USING (term)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
