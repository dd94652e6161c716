WITH pairs AS (
    SELECT
        stock_id,
        lag(price_date) OVER (PARTITION BY stock_id ORDER BY price_date) AS stopped,
        price_date AS resumed
    FROM daily_prices
)
SELECT stock_id, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days
FROM pairs
JOIN (SELECT DISTINCT price_date FROM daily_prices) ON price_date > stopped AND price_date < resumed
GROUP BY stock_id, resumed
