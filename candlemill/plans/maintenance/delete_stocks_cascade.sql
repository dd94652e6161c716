WITH deleted AS (
    SELECT stock_id
    FROM stocks
    WHERE symbol IN (SELECT symbol FROM stock_changes WHERE change_type = 'DELETE')
)
SELECT
    table_name,
    stock_id,
    count(*) AS rows_before,
    count(*) FILTER (stock_id NOT IN (FROM deleted)) AS rows_after
FROM (
    SELECT 'stocks' AS table_name, stock_id FROM stocks
    UNION ALL SELECT 'daily_prices', stock_id FROM daily_prices
    UNION ALL SELECT 'technical_indicators', stock_id FROM technical_indicators
    UNION ALL SELECT 'market_overview', stock_id FROM market_overview
)
GROUP BY table_name, stock_id
