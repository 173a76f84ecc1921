SELECT word, count(*) AS n, count(*) > 400 AS frequent
FROM (SELECT regexp_extract(word, '[a-z'']+') AS word FROM $description_words WHERE split = 'train')
WHERE word <> ''
GROUP BY word
