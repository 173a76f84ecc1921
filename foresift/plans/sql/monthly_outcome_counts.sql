SELECT deadline_month, final_status, count(*) AS n_campaigns
FROM $labelled_campaigns JOIN $campaign_time_features USING (project_id)
WHERE deadline_month IS NOT NULL
GROUP BY ALL
