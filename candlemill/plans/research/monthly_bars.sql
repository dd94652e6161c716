WITH months AS (
    SELECT
        stock_id,
        date_trunc('month', price_date)::DATE AS month_start,
        count(*) AS trading_days,
        first(open_price ORDER BY price_date, price_id) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        last(close_price ORDER BY price_date, price_id) AS close_price,
        sum(volume)::DECIMAL(38, 0) AS volume
    FROM daily_prices
    GROUP BY ALL
)
SELECT * EXCLUDE (p), CASE WHEN p > 0 THEN ((close_price - p) / p) * 100 END AS monthly_return_pct
FROM (
    SELECT *, lag(close_price::DOUBLE) OVER (PARTITION BY stock_id ORDER BY month_start) AS p
    FROM months
)
