SELECT
    price_id, stock_id, price_date, open_price, high_price, low_price, close_price, adjusted_close,
    volume,
    TRY_CAST(daily_return AS DECIMAL(10, 6)) AS daily_return,
    TRY_CAST(price_change AS DECIMAL(15, 4)) AS price_change,
    TRY_CAST(price_change_pct AS DECIMAL(10, 4)) AS price_change_pct,
    created_at,
    updated_at
FROM ${bars_with_returns}
