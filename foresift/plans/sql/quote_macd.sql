-- Each average is a running mean over its first n values, and exponential from then on.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quoted_at, quote_id) AS n
    FROM $usable_quotes
), averages AS (
    SELECT symbol, n, price AS fast, price AS slow, 0::DOUBLE AS line, 0::DOUBLE AS smooth
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT
        quote.symbol,
        quote.n,
        fast + (price - fast) * if(quote.n <= 12, 1 / quote.n, 2 / 13) AS next_fast,
        slow + (price - slow) * if(quote.n <= 26, 1 / quote.n, 2 / 27) AS next_slow,
        100 * (next_fast / next_slow - 1) AS next_line,
        smooth + (next_line - smooth) * if(quote.n <= 34, 1 / greatest(quote.n - 25, 1), 2 / 10)
    FROM averages
    JOIN numbered AS quote ON quote.symbol = averages.symbol AND quote.n = averages.n + 1
)
SELECT
    quote_id,
    symbol,
    quoted_at,
    price,
    CASE WHEN n >= 26 THEN line END AS macd,
    CASE WHEN n >= 34 THEN smooth END AS signal,
    macd - signal AS histogram
FROM numbered JOIN averages USING (symbol, n)
