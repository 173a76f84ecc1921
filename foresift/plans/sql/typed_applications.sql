-- Applications with a label, finite numbers only, and the two dates parsed where they are real.
SELECT
    * EXCLUDE (
        score_5, risk_rate, amount_borrowed, borrowed_in_months, credit_limit, income, ok_since,
        n_bankruptcies, n_defaulted_loans
    ),
    CASE WHEN isfinite(COLUMNS('score_5|risk_rate|borrowed|credit_limit|income|ok_since|^n_'))
        THEN COLUMNS('score_5|risk_rate|borrowed|credit_limit|income|ok_since|^n_') END,
    CASE WHEN split = 'train' THEN coalesce(lower(defaulted) = 'true', false)::INT END AS label,
    CASE WHEN regexp_full_match(last_payment, '\d{4}-\d\d-\d\d') AND last_payment >= '0001'
        THEN TRY_CAST(last_payment AS DATE) END AS paid_on,
    CASE WHEN regexp_full_match(end_last_loan, '\d{4}-\d\d-\d\d') AND end_last_loan >= '0001'
        THEN TRY_CAST(end_last_loan AS DATE) END AS ended_on
FROM credit_applications
