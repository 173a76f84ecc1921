WITH windows AS (
    SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY quoted_at, quote_id ROWS 19 PRECEDING)
        AS prices
    FROM $usable_quotes
)
SELECT
    quote_id,
    symbol,
    quoted_at,
    price,
    CASE WHEN len(prices) = 20 THEN list_avg(prices) END AS middle,
    middle + 2 * list_stddev_pop(prices) AS upper,
    middle - 2 * list_stddev_pop(prices) AS lower,
    (price - lower) / nullif(upper - lower, 0) AS percent_b
FROM windows
