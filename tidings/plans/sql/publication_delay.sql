WITH delays AS (
    SELECT source, epoch(date_trunc('second', fetched_at))::BIGINT - epoch(CASE
        WHEN regexp_full_match(published, '\w{3}, \d\d? \w{3} \d{4} \d\d:\d\d:\d\d (GMT|[+-]\d{4})')
            THEN try_strptime(replace(published[6:], 'GMT', '+0000'), '%d %b %Y %H:%M:%S %z')
        WHEN regexp_full_match(published, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN try_cast(published AS TIMESTAMPTZ) END)::BIGINT AS delay
    FROM {{first_sightings}}
), sorted AS (
    SELECT source, count(*) AS n_articles, count(delay) AS n_dated,
           count(*) FILTER (delay < 0) AS n_future, list(delay ORDER BY delay NULLS LAST) AS ladder
    FROM delays GROUP BY source
)
SELECT * EXCLUDE (ladder), ladder[(n_dated * 50 + 99) // 100] AS median_delay_s,
       ladder[(n_dated * 95 + 99) // 100] AS p95_delay_s
FROM sorted
