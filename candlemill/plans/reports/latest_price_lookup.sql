SELECT lookup_id, symbol, price_date, close_price, daily_return
FROM ${bars_with_returns}
JOIN stocks USING (stock_id)
JOIN price_lookups USING (symbol)
WHERE bars_after = 0
