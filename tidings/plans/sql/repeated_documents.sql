WITH versions AS (
    SELECT source, count(body) AS n_served, coalesce(strlen(body), 0) AS size
    FROM {{fetches}}
    GROUP BY source, body
)
SELECT source,
       sum(n_served)::BIGINT AS n_documents,
       sum(greatest(n_served - 1, 0))::BIGINT AS n_repeats,
       sum(n_served * size)::BIGINT AS n_bytes,
       sum(greatest(n_served - 1, 0) * size)::BIGINT AS repeated_bytes
FROM versions
GROUP BY source
