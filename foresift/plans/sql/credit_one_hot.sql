WITH cells AS (
    SELECT
        ids,
        split,
        unnest(['score_1', 'score_2', 'sign', 'real_state']) AS source_column,
        unnest([concat(score_1), concat(score_2), concat(sign), concat(real_state)]) AS level
    FROM credit_applications
), levels AS (
    SELECT
        source_column,
        level,
        source_column || 'OHE_' || level AS hot_column,
        (row_number() OVER (PARTITION BY source_column ORDER BY level) - 1)::INT AS hot_index
    FROM (SELECT DISTINCT source_column, level FROM cells WHERE split = 'train')
), sizes AS (
    SELECT source_column, count(*)::INT AS size FROM levels GROUP BY source_column
)
SELECT ids, source_column, hot_column, hot_index, coalesce(size, 0) AS n_levels
FROM cells LEFT JOIN levels USING (source_column, level) LEFT JOIN sizes USING (source_column)
