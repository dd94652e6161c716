SELECT price_id, 'stock_id,price_date' AS column_name, 'REPEATED' AS violation
FROM daily_prices
QUALIFY count(*) OVER (PARTITION BY stock_id, price_date) > 1
UNION ALL
SELECT price_id, column_name, 'TOO_WIDE'
FROM ${bars_with_returns}
UNPIVOT (value FOR column_name IN (daily_return, price_change, price_change_pct))
JOIN (
    VALUES ('daily_return', 1e4), ('price_change', 1e11), ('price_change_pct', 1e6)
) AS limits (column_name, bound) USING (column_name)
WHERE abs(value) >= bound
