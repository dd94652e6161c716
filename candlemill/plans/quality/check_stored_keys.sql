WITH keyed AS (
    SELECT 'market_overview' AS table_name, stock_id, overview_date AS day FROM market_overview
    UNION ALL
    SELECT 'daily_prices', stock_id, price_date FROM daily_prices
)
SELECT
    table_name,
    stock_id,
    count(*) AS records_checked,
    count(DISTINCT day) AS key_count,
    count(DISTINCT day) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (copies > 1) AS records_failed,
    min(day) FILTER (copies > 1) AS first_repeated_date
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, stock_id, day) AS copies FROM keyed)
GROUP BY ALL
