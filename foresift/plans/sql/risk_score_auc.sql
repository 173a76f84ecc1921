-- The Mann-Whitney statistic, from the mean ranks of the positive rows.
WITH ranked AS (
    SELECT label, (rank() OVER in_order + count(*) OVER in_order) / 2 AS mean_rank
    FROM $typed_applications
    WHERE split = 'train' AND risk_rate IS NOT NULL
    WINDOW in_order AS (ORDER BY risk_rate)
)
SELECT
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (avg(mean_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM ranked
