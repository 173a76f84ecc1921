WITH tried AS (
    SELECT final_status, created_week, unnest(range(0, 55, 5))::INT AS bin_low
    FROM $labelled_campaigns JOIN $campaign_time_features USING (project_id)
    WHERE created_week IS NOT NULL
)
SELECT
    final_status,
    bin_low,
    bin_low + 5 AS bin_high,
    count(*) FILTER (created_week > bin_low AND created_week <= bin_low + 5) AS n_campaigns
FROM tried
GROUP BY final_status, bin_low
