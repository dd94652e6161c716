SELECT symbol, company_name, sector, price_date, close_price, volume, daily_return, price_change_pct
FROM ${bars_with_returns}
JOIN stocks USING (stock_id)
WHERE bars_after = 0 AND is_active
