SELECT * FROM $campaign_naive_bayes_job JOIN $sentiment_score USING (project_id)
