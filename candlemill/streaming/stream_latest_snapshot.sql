SELECT stock_id, symbol, price_date, close_price, volume, indicator_date AS rsi_date, rsi
FROM ${latest_prices}
JOIN stocks USING (symbol)
LEFT JOIN ${rsi_dashboard} USING (symbol)
