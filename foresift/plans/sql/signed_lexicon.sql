SELECT
    trim(split_part(entry, ';', 1), concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))) AS word,
    CASE list_name WHEN 'positive' THEN 1 ELSE -1 END AS score
FROM word_lists
WHERE list_name IN ('positive', 'negative') AND word <> ''
