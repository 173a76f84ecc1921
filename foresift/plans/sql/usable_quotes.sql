SELECT DISTINCT quote_id, symbol, quoted_at, price FROM fx_quotes WHERE isfinite(price) AND price > 0
