SELECT project_id, sum(sentiment)::BIGINT AS sentiment
FROM campaigns LEFT JOIN $word_sentiment USING (project_id)
GROUP BY project_id
