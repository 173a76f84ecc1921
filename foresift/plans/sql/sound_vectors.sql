-- The complete vectors with finite values, each with all its eight features.
SELECT
    *,
    if(indices IS NULL, vals, [coalesce(vals[list_position(indices, i)], 0) FOR i IN range(8)])
        AS features
FROM feature_vectors
WHERE len([v FOR v IN vals IF isfinite(v)]) = len(vals)
    AND len(vals) = coalesce(len(indices), 8)
    AND (indices IS NULL OR indices = [i FOR i IN range(8) IF list_contains(indices, i)])
