SELECT
    stock_id,
    price_date,
    previous_close,
    price_change,
    price_change_pct,
    intraday_range,
    intraday_range_pct,
    daily_return
FROM ${bars_with_returns}
