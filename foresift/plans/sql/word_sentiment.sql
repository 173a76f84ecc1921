WITH grades AS (
    SELECT entry AS word, sum(score) AS score FROM word_lists WHERE list_name = 'graded' GROUP BY ALL
)
SELECT project_id, word, count(*) AS n, coalesce(sum(score), 0)::BIGINT AS sentiment
FROM $description_words LEFT JOIN grades USING (word)
GROUP BY project_id, word
