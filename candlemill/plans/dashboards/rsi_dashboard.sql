SELECT
    symbol,
    indicator_date,
    indicator_value AS rsi,
    rsi::DECIMAL(13, 1) AS rsi_shown,
    CASE WHEN rsi < 30 THEN 'Oversold' WHEN rsi > 70 THEN 'Overbought' ELSE 'Neutral' END
        AS rsi_zone
FROM technical_indicators
JOIN stocks USING (stock_id)
WHERE is_active AND indicator_type ILIKE 'rsi'
QUALIFY row_number() OVER (
    PARTITION BY stock_id ORDER BY indicator_date DESC, indicator_id DESC
) = 1
