SELECT word, count(*) AS n
FROM (SELECT regexp_extract(word, '[a-z'']+') AS word FROM $description_words)
WHERE word <> ''
GROUP BY word
