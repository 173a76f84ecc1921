SELECT
    final_status,
    n,
    min(length) FILTER (NOT is_outlier) / 86400 AS lower_whisker,
    low / 86400 AS lower_hinge,
    median(length) / 86400 AS median,
    high / 86400 AS upper_hinge,
    max(length) FILTER (NOT is_outlier) / 86400 AS upper_whisker,
    count(*) FILTER (is_outlier) AS n_outliers
FROM $fenced_durations
GROUP BY final_status, n, low, high
