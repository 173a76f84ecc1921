SELECT *
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY received_at DESC) = 1
