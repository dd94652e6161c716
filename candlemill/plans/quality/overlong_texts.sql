-- The columns for which a request to change a stock sets too long a text.
SELECT change_id, column_name
FROM stock_changes
UNPIVOT (content FOR column_name IN (symbol, company_name, sector, industry, exchange, currency))
JOIN (
    VALUES ('symbol', 10), ('company_name', 255), ('sector', 100), ('industry', 100),
        ('exchange', 50), ('currency', 3)
) AS limits (column_name, longest) USING (column_name)
WHERE length(content) > longest AND (column_name = 'symbol' OR column_name IN given_fields)
