WITH steps AS (
    SELECT
        *,
        lag(close_price) OVER (PARTITION BY stock_id ORDER BY price_date, price_id) AS prev_close,
        nullif(prev_close::DECIMAL(38, 4) * 10000, 0)::HUGEINT AS base,
        ((close_price - prev_close)::DECIMAL(38, 4) * 10000)::HUGEINT * 10000 AS gain
    FROM daily_prices
    WHERE price_date >= DATE '2025-06-25'
)
SELECT
    symbol,
    price_date,
    close_price,
    prev_close,
    ((2 * gain + sign(gain) * abs(base)) // (2 * base) * 0.01)::DECIMAL(22, 2) AS daily_return_pct
FROM steps
JOIN stocks USING (stock_id)
