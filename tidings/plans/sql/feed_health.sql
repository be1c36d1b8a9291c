WITH counted AS (
    SELECT f.poll_id, f.feed_pos, f.error, f.fetched_at, count(e.entry_pos) AS found
    FROM {{fetches}} f LEFT JOIN {{parse_feed_documents}} e USING (poll_id, feed_pos)
    GROUP BY ALL
)
SELECT feed_pos, source, count(poll_id) AS n_fetches, count(error) AS n_failed,
       count(*) FILTER (error IS NULL AND found = 0) AS n_empty,
       coalesce(sum(found) FILTER (error IS NULL), 0)::BIGINT AS n_entries,
       n_failed / nullif(n_fetches, 0) AS failure_rate,
       max(fetched_at) FILTER (error IS NULL AND found > 0) AS last_entries_at
FROM feeds LEFT JOIN counted USING (feed_pos)
GROUP BY feed_pos, source
