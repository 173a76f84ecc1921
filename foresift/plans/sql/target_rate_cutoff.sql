WITH placed AS (
    SELECT
        ids,
        risk_rate,
        count(risk_rate) OVER () AS n,
        n - n * 65968 // 100000 AS k,
        row_number() OVER (ORDER BY risk_rate DESC NULLS LAST) AS place
    FROM $typed_applications
)
SELECT
    ids,
    k,
    max(risk_rate) FILTER (place = k) OVER () AS cutoff,
    (risk_rate > cutoff)::INT AS predicted
FROM placed
