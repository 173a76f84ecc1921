WITH features AS (
    SELECT * FROM $credit_features
), numbers AS (
    SELECT ids, unnest(range(12)) AS feature_index, unnest([
        'risk_rate', 'amount_borrowed', 'borrowed_in_months', 'credit_limit', 'income', 'ok_since',
        'n_bankruptcies', 'n_defaulted_loans', 'log_score_5', 'has_facebook_profile', 'is_female',
        'channel_not_empty'
    ]) AS feature, unnest([
        risk_rate, amount_borrowed, borrowed_in_months, credit_limit, income, ok_since,
        n_bankruptcies, n_defaulted_loans, log_score_5, has_facebook_profile, is_female,
        channel_not_empty
    ]) AS cell_value
    FROM features
), indicators AS (
    SELECT ids, 11 + dense_rank() OVER (ORDER BY list_position(
        ['score_1', 'real_state', 'sign', 'last_paymentFac', 'end_last_loanFac'],
        split_part(feature, 'OHE_', 1)
    ), feature) AS feature_index, feature, 1 AS cell_value
    FROM (SELECT ids, unnest(hot_columns) AS feature FROM features)
)
SELECT ids, feature_index::INT AS feature_index, feature, cell_value
FROM (SELECT * FROM numbers UNION ALL SELECT * FROM indicators)
WHERE cell_value IS DISTINCT FROM 0
