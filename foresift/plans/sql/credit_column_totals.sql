SELECT
    split,
    count(*) AS n_rows,
    avg(label) AS mean_label, sum(label)::BIGINT AS sum_label,
    avg(risk_rate) AS mean_risk_rate, sum(risk_rate) AS sum_risk_rate,
    avg(amount_borrowed) AS mean_amount_borrowed, sum(amount_borrowed) AS sum_amount_borrowed,
    avg(borrowed_in_months) AS mean_borrowed_in_months,
    sum(borrowed_in_months) AS sum_borrowed_in_months,
    avg(credit_limit) AS mean_credit_limit, sum(credit_limit) AS sum_credit_limit,
    avg(income) AS mean_income, sum(income) AS sum_income,
    avg(ok_since) AS mean_ok_since, sum(ok_since) AS sum_ok_since,
    avg(n_bankruptcies) AS mean_n_bankruptcies, sum(n_bankruptcies) AS sum_n_bankruptcies,
    avg(n_defaulted_loans) AS mean_n_defaulted_loans,
    sum(n_defaulted_loans) AS sum_n_defaulted_loans
FROM $typed_applications
GROUP BY split
