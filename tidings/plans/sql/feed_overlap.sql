WITH carried AS (
    SELECT id, source, min(fetched_at) AS since, count(*) OVER (PARTITION BY source) AS size
    FROM {{sightings}} WHERE title || link <> '' GROUP BY id, source
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) FILTER (a.since < b.since) AS n_a_first,
       count(*) FILTER (a.since > b.since) AS n_b_first
FROM carried a JOIN carried b ON a.id = b.id AND a.source < b.source
GROUP BY a.source, b.source, a.size, b.size
