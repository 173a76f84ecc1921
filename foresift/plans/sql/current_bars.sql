SELECT
    symbol,
    bar_date,
    CASE WHEN isfinite(COLUMNS('price|volume')) THEN COLUMNS('price|volume') END
FROM $price_bar_upsert
