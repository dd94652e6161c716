SELECT
    symbol, company_name, price_date, open_price, high_price, low_price, close_price, volume,
    price_change_pct, daily_return,
    (
        SELECT indicator_value
        FROM technical_indicators AS stored
        WHERE stored.stock_id = stocks.stock_id AND indicator_type ILIKE 'rsi'
        ORDER BY stored.created_at DESC NULLS FIRST, indicator_date DESC, indicator_id DESC
        LIMIT 1
    ) AS rsi_value
FROM ${bars_with_returns}
JOIN stocks USING (stock_id)
WHERE bars_after = 0 AND is_active
