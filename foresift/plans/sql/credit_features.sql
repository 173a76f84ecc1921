WITH indicators AS (
    SELECT ids, hot_column
    FROM $credit_one_hot
    WHERE source_column <> 'score_2' AND hot_column IS NOT NULL
    UNION ALL
    SELECT ids, source_column || 'FacOHE_' || level
    FROM $application_months JOIN $credit_shared_months USING (source_column, level)
), listed AS (
    SELECT ids, list(hot_column ORDER BY hot_column) AS names FROM indicators GROUP BY ids
)
SELECT
    ids, split, label, risk_rate, amount_borrowed, borrowed_in_months, credit_limit, income,
    ok_since, n_bankruptcies, n_defaulted_loans,
    CASE WHEN score_5 > -1 THEN ln(1 + score_5) END AS log_score_5,
    coalesce(lower(facebook_profile) = 'true', false)::INT AS has_facebook_profile,
    coalesce(gender = 'f', false)::INT AS is_female,
    coalesce(channel <> '', false)::INT AS channel_not_empty,
    coalesce(names, []) AS hot_columns
FROM $typed_applications LEFT JOIN listed USING (ids)
