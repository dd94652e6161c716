WITH candidates AS (
    SELECT
        lookup_id,
        close_price,
        time_period,
        row_number() OVER (PARTITION BY lookup_id ORDER BY price_date DESC, price_id DESC) AS age
    FROM price_lookups
    JOIN daily_prices USING (stock_id)
    WHERE price_date <= end_date
),
taken AS (
    SELECT lookup_id, close_price FROM candidates WHERE time_period IS NULL OR age <= time_period
)
SELECT
    lookup_id,
    stock_id,
    end_date,
    time_period,
    count(close_price) AS bars_used,
    mean(close_price) AS moving_average
FROM price_lookups
LEFT JOIN taken USING (lookup_id)
GROUP BY ALL
