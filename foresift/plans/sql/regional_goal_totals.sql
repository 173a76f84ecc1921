SELECT
    coalesce(region_name, 'unknown') AS region_name,
    currency,
    count(*) AS n_campaigns,
    sum(dollar_goal) AS total_dollars,
    avg(dollar_goal) AS mean_dollars
FROM campaigns
JOIN $campaign_dollar_goals USING (project_id)
LEFT JOIN country_regions USING (country)
WHERE rate IS NOT NULL
GROUP BY ALL
