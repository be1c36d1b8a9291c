WITH texts AS (
    SELECT *, try(decode(msg_value)) AS content FROM news_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS article
    FROM texts
), fields AS (
    SELECT msg_partition, msg_offset, msg_value, make_timestamp(epoch_us(msg_time)) AS msg_time,
           article IS NOT NULL AS is_readable,
           article ->> 'id' AS id, article ->> 'title' AS title, article ->> 'summary' AS summary,
           article ->> 'link' AS link, article ->> 'source' AS source,
           article ->> 'published_at' AS published_at, article ->> 'collected_at' AS stated_time
    FROM objects
)
SELECT *, CASE
    WHEN regexp_full_match(stated_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(stated_time AS TIMESTAMP)
    WHEN regexp_full_match(stated_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
        THEN make_timestamp(epoch_us(try_cast(stated_time AS TIMESTAMPTZ))) END AS collected_at
FROM fields
