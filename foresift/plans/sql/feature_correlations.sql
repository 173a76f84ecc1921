WITH cells AS (
    SELECT vector_id, unnest(range(8)) AS feature, unnest(features) AS x FROM $sound_vectors
), ranked AS (
    SELECT *, (rank() OVER in_order + count(*) OVER in_order) / 2 AS mean_rank
    FROM cells
    WINDOW in_order AS (PARTITION BY feature ORDER BY x)
), measured AS (
    SELECT
        a.feature * 8 + b.feature AS cell,
        corr(a.x, b.x) AS of_values,
        corr(a.mean_rank, b.mean_rank) AS of_ranks
    FROM ranked AS a JOIN ranked AS b USING (vector_id)
    GROUP BY cell
)
SELECT
    (cell // 8)::INT AS i,
    (cell % 8)::INT AS j,
    CASE WHEN i = j THEN 1 WHEN isfinite(of_values) THEN of_values END AS pearson,
    CASE WHEN i = j THEN 1 WHEN isfinite(of_ranks) THEN of_ranks END AS spearman
FROM range(64) AS grid (cell) LEFT JOIN measured USING (cell)
