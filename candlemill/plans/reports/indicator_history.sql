SELECT
    indicator_id,
    symbol,
    row_number() OVER (
        PARTITION BY symbol
        ORDER BY indicator_date DESC, indicator_type, time_period NULLS LAST, indicator_id
    ) AS list_position,
    indicator_date,
    indicator_type,
    indicator_value,
    time_period
FROM technical_indicators
JOIN stocks USING (stock_id)
WHERE indicator_date >= DATE '2025-05-31'
