SELECT
    unnest(['Total Stocks', 'Active Stocks']) AS metric,
    unnest([count(*), count(*) FILTER (is_active)])::VARCHAR AS metric_value
FROM stocks
UNION ALL
SELECT
    unnest(['Total Price Records', 'Avg Records per Stock', 'Price Records with NULLs']),
    unnest([
        bars::VARCHAR,
        ((200 * bars + owners) // nullif(2 * owners, 0) * 0.01)::VARCHAR,
        (bars - complete)::VARCHAR
    ])
FROM (
    SELECT
        count(*) AS bars,
        count(DISTINCT stock_id) AS owners,
        count(sign(open_price) * sign(close_price) * sign(volume)) AS complete
    FROM daily_prices
)
