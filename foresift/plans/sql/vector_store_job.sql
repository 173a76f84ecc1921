SELECT
    vector_id,
    indices IS NOT NULL AS is_sparse,
    len(vals)::INT AS stored,
    features[1] AS f0, features[2] AS f1, features[3] AS f2, features[4] AS f3,
    features[5] AS f4, features[6] AS f5, features[7] AS f6, features[8] AS f7
FROM $sound_vectors
