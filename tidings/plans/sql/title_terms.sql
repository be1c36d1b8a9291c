SELECT title, unnest(list_distinct(
    regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[\p{L}\p{N}]+'))) AS term
FROM (SELECT DISTINCT title FROM sentiment_archive)
