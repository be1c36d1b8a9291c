SELECT poll_id, feed_pos, entry_pos, source, id, title,
       (SELECT string_agg(keyword, ',' ORDER BY keyword) FROM {{keywords}}
        WHERE contains(searched, keyword)) AS keywords
FROM {{sightings}}
WHERE is_relevant
