SELECT i, j, pearson AS r FROM $feature_correlations
