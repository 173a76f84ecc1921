SELECT symbol, quote_id, quoted_at, price
FROM $usable_quotes
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, quote_id DESC) = 1
