WITH scores AS (
    SELECT risk_rate FROM credit_applications WHERE isfinite(risk_rate)
), counted AS (
    SELECT step, (SELECT count(*) FROM scores WHERE risk_rate > (100 + step) / 1000) AS positives
    FROM range(1, 501) AS steps (step)
)
SELECT
    step::INT AS step,
    (100 + step) / 1000 AS cutoff,
    positives,
    positives / (SELECT nullif(count(*), 0) FROM scores) AS positive_rate
FROM counted
