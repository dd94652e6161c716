SELECT stock_id, symbol, company_name FROM stocks WHERE is_active ORDER BY symbol
