SELECT
    project_id,
    final_status,
    row_number() OVER (ORDER BY project_id) AS row_no,
    CASE WHEN row_no <= 3 * count(*) OVER () // 5 THEN 'fit' ELSE 'holdout' END AS role
FROM $labelled_campaigns
