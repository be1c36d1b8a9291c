-- Feed entries with defaults, id and relevance. DuckDB's lower() would drop the dot of a dotted I.
WITH filled AS (
    SELECT poll_id, feed_pos, entry_pos, source,
           coalesce(title, '') AS title, coalesce(summary, '') AS summary,
           coalesce(link, '') AS link, coalesce(published, '') AS published,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM feed_entries
)
SELECT *, md5(title || link) AS id,
       lower(replace(title || ' ' || summary, chr(304), 'i' || chr(775))) AS searched,
       regexp_matches(searched, (SELECT string_agg(keyword, '|') FROM {{keywords}})) AS is_relevant
FROM filled
