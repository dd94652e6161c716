SELECT
    stock_id,
    symbol,
    TRY_CAST(price_date AS DATE) AS price_date,
    open_price,
    high_price,
    low_price,
    close_price,
    volume,
    extraction_timestamp
FROM ${checked_bars}
WHERE is_valid
