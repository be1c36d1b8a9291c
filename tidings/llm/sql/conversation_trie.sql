WITH numbered AS (
    SELECT conv_id, turn, dense_rank() OVER (ORDER BY coalesce(role, ''), md5(coalesce(text, ''))) AS content,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS n_words
    FROM conversations
), stored AS (
    SELECT conv_id, list([content, n_words] ORDER BY turn NULLS FIRST, content) AS turns,
           -- The last two bits of the id's CRC-32.
           3 - list_reduce(
               list_transform(string_split(conv_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
               lambda crc, byte: list_reduce(
                   range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)
               ),
               4294967295
           ) % 4 AS n_head
    FROM numbered GROUP BY conv_id
), rebuilt AS (
    SELECT own.conv_id, coalesce(base.turns[:own.n_head], []) || own.turns[own.n_head + 1:] AS turns
    FROM stored AS own LEFT JOIN stored AS base ON base.conv_id = own.conv_id - own.conv_id % 20
), nodes AS (
    SELECT turns[:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM rebuilt)
    GROUP BY ALL
), counted AS (
    SELECT nodes.*, coalesce(n, 0) AS n_children
    FROM nodes LEFT JOIN (
        SELECT path[:depth - 1] AS path, count(*) AS n FROM nodes WHERE depth > 0 GROUP BY ALL
    ) USING (path)
), subtrees AS (
    SELECT path[:above] AS top, count(*) FILTER (n_children = 0) AS n_leaves,
           sum((n_convs - 1) * coalesce(path[depth][2], 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM counted)
    GROUP BY ALL
)
SELECT node.conv_id, node.depth, if(node.depth > 0, parent.conv_id, NULL) AS parent_conv_id, node.n_convs,
       n_children, n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM counted AS node
JOIN subtrees ON top = node.path
JOIN nodes AS parent ON parent.path = node.path[:greatest(node.depth - 1, 0)]
