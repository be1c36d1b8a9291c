WITH hits AS (
    SELECT keyword, count(*) OVER (PARTITION BY poll_id, feed_pos, entry_pos) AS n_keywords,
           list_contains(regexp_extract_all(searched, '[a-z]+'), keyword) AS stands_alone
    FROM (SELECT DISTINCT * FROM {{sightings}}) JOIN {{keywords}} ON contains(searched, keyword)
)
SELECT keyword, count(n_keywords) AS n_entries, count(*) FILTER (n_keywords = 1) AS n_sole,
       count(*) FILTER (NOT stands_alone) AS n_inside_only
FROM {{keywords}} LEFT JOIN hits USING (keyword)
GROUP BY keyword
