SELECT
    source_column,
    level,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows
FROM $application_months
GROUP BY source_column, level
HAVING train_rows > 0 AND test_rows > 0
