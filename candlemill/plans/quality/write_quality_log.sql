-- All columns but the two ids.
WITH bars AS (
    SELECT 'raw_prices' AS table_name, * FROM raw_prices
    UNION ALL BY NAME
    SELECT 'daily_prices' AS table_name, * REPLACE (price_date::VARCHAR AS price_date)
    FROM daily_prices
),
outcomes AS (
    SELECT
        table_name,
        unnest(['NULL_CHECK', 'DUPLICATE_CHECK', 'RANGE_CHECK']) AS check_type,
        count(stock_id) AS records_checked,
        unnest([
            count(stock_id) FILTER (open_price IS NULL OR close_price IS NULL OR volume IS NULL),
            count(price_date) - count(DISTINCT stock_id || ' ' || price_date),
            count(*) FILTER (
                least(open_price, high_price, low_price, close_price) <= 0
                OR volume < 0
                OR high_price < greatest(open_price, low_price, close_price)
                OR low_price > least(open_price, high_price, close_price)
            )
        ]) AS records_failed
    FROM (VALUES ('raw_prices'), ('daily_prices')) AS checked (table_name)
    LEFT JOIN bars USING (table_name)
    GROUP BY table_name
)
SELECT
    *,
    records_checked - records_failed AS records_passed,
    ((20000 * records_failed + records_checked) // nullif(2 * records_checked, 0) * 0.01)
        ::DECIMAL(5, 2) AS failure_percentage,
    TIMESTAMP '2025-07-15' AS check_timestamp
FROM outcomes
