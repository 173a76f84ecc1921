WITH usable AS (
    SELECT DISTINCT quote_id, symbol, quoted_at, price
    FROM fx_quotes
    WHERE isfinite(price) AND price > 0 AND year(quoted_at) BETWEEN 1 AND 9999
),
bars AS (
    SELECT symbol, quoted_at::DATE AS bar_date,
        first(price ORDER BY quoted_at, quote_id) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        last(price ORDER BY quoted_at, quote_id) AS close_price,
        count(*) AS n_quotes
    FROM usable
    GROUP BY ALL
)
SELECT *, close_price - lag(close_price) OVER days AS price_change,
    100 * (price_change / lag(close_price) OVER days) AS percent_change
FROM bars
WINDOW days AS (PARTITION BY symbol ORDER BY bar_date)
