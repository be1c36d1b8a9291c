WITH latest AS (
    SELECT * FROM lexicon_edits QUALIFY edit_id = max(edit_id) OVER (PARTITION BY token)
)
SELECT token, kind, value, 'same' AS change FROM lexicon WHERE token NOT IN (SELECT token FROM latest)
UNION ALL
SELECT token, e.kind, e.value,
       CASE WHEN l.kind IS NULL THEN 'added' WHEN (e.kind, e.value) = (l.kind, l.value) THEN 'same' ELSE 'changed' END
FROM latest e LEFT JOIN lexicon l USING (token)
WHERE e.kind IS NOT NULL AND e.value IS NOT NULL
