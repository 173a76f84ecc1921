SELECT project_id, final_status, length / 86400 AS duration_days
FROM $fenced_durations
WHERE is_outlier
