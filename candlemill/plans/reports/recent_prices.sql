SELECT symbol, company_name, price_date, open_price, close_price, volume, daily_return
FROM ${bars_with_returns}
JOIN stocks USING (stock_id)
WHERE bars_after < 10
