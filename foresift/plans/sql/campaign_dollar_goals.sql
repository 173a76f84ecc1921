-- The rates are dollars per unit of each currency.
WITH rates (currency, rate) AS (
    VALUES ('AUD', 0.9451), ('CAD', 0.9546), ('DKK', 0.1507), ('EUR', 1.3291), ('GBP', 1.5883),
        ('NOK', 0.1666), ('NZD', 0.7787), ('SEK', 0.1451), ('USD', 1::DOUBLE)
)
SELECT
    project_id,
    rate,
    CASE WHEN isfinite(goal * rate) THEN goal * rate END AS dollar_goal,
    CASE WHEN isfinite(dollar_goal / nullif(duration_days, 0)) THEN dollar_goal / duration_days END
        AS dollars_per_day,
    CASE WHEN goal > -1 THEN ln(1 + goal) END AS log_goal,
    CASE WHEN prep_days > 0 THEN ln(prep_days) END AS log_prep,
    CASE WHEN duration_days > 0 THEN ln(duration_days) END AS log_duration
FROM $valid_campaigns
JOIN $campaign_time_features USING (project_id)
LEFT JOIN rates USING (currency)
