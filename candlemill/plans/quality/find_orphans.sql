SELECT child_table, 'stock_id' AS key_column, stock_id AS missing_id, count(*) AS orphan_rows
FROM (
    SELECT 'daily_prices' AS child_table, stock_id FROM daily_prices
    UNION ALL SELECT 'technical_indicators', stock_id FROM technical_indicators
    UNION ALL SELECT 'market_overview', stock_id FROM market_overview
    UNION ALL SELECT 'raw_prices', stock_id FROM raw_prices
)
ANTI JOIN stocks USING (stock_id)
GROUP BY ALL
UNION ALL
SELECT 'data_quality_log', 'execution_id', execution_id, count(*)
FROM data_quality_log
ANTI JOIN etl_execution_log USING (execution_id)
WHERE execution_id IS NOT NULL
GROUP BY ALL
