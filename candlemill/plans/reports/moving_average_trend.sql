WITH sums AS (
    SELECT
        *,
        sum(units) OVER (history ROWS 9 PRECEDING) AS short,
        count(*) OVER (history ROWS 9 PRECEDING) AS few,
        sum(units) OVER (history ROWS 49 PRECEDING) AS long,
        count(*) OVER (history ROWS 49 PRECEDING) AS many
    FROM (SELECT *, (close_price::DECIMAL(38, 4) * 10000)::HUGEINT AS units FROM daily_prices)
    WINDOW history AS (PARTITION BY stock_id ORDER BY price_date, price_id)
)
SELECT
    symbol,
    price_date,
    close_price::DECIMAL(15, 2) AS close_price,
    ((short + sign(short) * few * 50) // (few * 100) * 0.01)::DECIMAL(15, 2) AS sma_10,
    ((long + sign(long) * many * 50) // (many * 100) * 0.01)::DECIMAL(15, 2) AS sma_50,
    ['Bearish', 'Neutral', 'Bullish'][sign(short * many - long * few) + 2] AS trend_signal
FROM sums
JOIN stocks USING (stock_id)
WHERE is_active AND price_date >= DATE '2025-05-31'
