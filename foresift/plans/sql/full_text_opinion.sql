WITH words AS (
    SELECT project_id, unnest(string_split(lower(clean_text), ' ')) AS word
    FROM $campaign_clean_text
), scored AS (
    SELECT project_id, coalesce(score, 0) AS score
    FROM words LEFT JOIN $signed_lexicon USING (word)
    WHERE word <> '' AND word NOT IN (SELECT entry FROM word_lists WHERE list_name = 'stop_en')
)
SELECT project_id, sum(score)::BIGINT AS sentiment
FROM campaigns LEFT JOIN scored USING (project_id)
GROUP BY project_id
