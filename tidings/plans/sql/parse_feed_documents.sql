WITH documents AS (
    SELECT *, regexp_extract_all(body, '(?s)<item[\s>].*?</item>|<entry[\s>].*?</entry>') AS items
    FROM {{fetches}}
), items AS (
    SELECT poll_id, feed_pos, source, fetched_at,
           generate_subscripts(items, 1) - 1 AS entry_pos, unnest(items) AS item
    FROM documents
), raw AS (
    SELECT *, list_transform(
               ['title', 'description', 'summary', 'content', 'link', 'pubDate', 'published'],
               lambda tag: regexp_extract(item, '(?s)<' || tag || '(?: [^>]*[^/])?>(.*?)</' || tag || '>', 1)
           ) || [regexp_extract(item, '<link (?:rel="alternate" )?href="([^"]*)"', 1)] AS fields
    FROM items
), decoded AS (
    SELECT *, starts_with(item, '<entry') AS is_atom, list_transform(fields, lambda field: nullif(trim(
        array_to_string(list_transform(
            regexp_extract_all(field, '(?s)<!\[CDATA\[.*?\]\]>|&#?\w+;|[^&<]+|.'),
            lambda piece: CASE
                WHEN starts_with(piece, '<![CDATA[') THEN piece[10:-4]
                WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
                WHEN regexp_full_match(piece, '&#x[[:xdigit:]]+;') THEN chr(('0' || piece[3:-2])::INT)
                WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>' WHEN piece = '&amp;' THEN '&'
                WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
                ELSE piece END), ''),
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS texts
    FROM raw
)
SELECT poll_id, feed_pos, entry_pos, source, texts[1] AS title,
       if(is_atom, coalesce(texts[3], texts[4]), texts[2]) AS summary,
       if(is_atom, texts[8], texts[5]) AS link,
       if(is_atom, texts[7], texts[6]) AS published,
       fetched_at
FROM decoded
