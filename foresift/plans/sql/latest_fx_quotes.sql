WITH pairs AS (
    SELECT *, from_currency || to_currency || '=X' AS symbol
    FROM (VALUES ('CAD', 'USD'), ('JPY', 'USD'), ('USD', 'EUR')) AS asked (from_currency, to_currency)
)
SELECT * FROM pairs LEFT JOIN $latest_quotes USING (symbol)
