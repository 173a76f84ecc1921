SELECT
    final_status,
    count(*) AS n_campaigns,
    avg((deadline = state_changed_at)::INT) AS same_time_share,
    avg(abs(deadline - state_changed_at)) AS mean_gap_seconds
FROM $labelled_campaigns
WHERE deadline IS NOT NULL AND state_changed_at IS NOT NULL
GROUP BY final_status
