SELECT
    symbol,
    bar_date,
    row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC)::INT AS recency,
    close_price
FROM $current_bars
QUALIFY recency <= 10
