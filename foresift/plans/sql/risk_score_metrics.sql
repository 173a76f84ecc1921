SELECT
    count(*) AS n,
    avg(label) AS positive_rate,
    avg(risk_rate) AS mean_score,
    avg(((risk_rate > 0.5)::INT <> label)::INT) AS error_rate,
    avg(-ln(greatest(least(if(label = 1, risk_rate, 1 - risk_rate), 1), 1e-15))) AS log_loss,
    2 * log_loss AS deviance
FROM $typed_applications
WHERE split = 'train' AND risk_rate IS NOT NULL
