WITH days AS (
    SELECT
        stock_id,
        indicator_date,
        max(indicator_value) FILTER (time_period = 50) AS sma_50,
        max(indicator_value) FILTER (time_period = 200) AS sma_200,
        sign(sma_50 - sma_200) AS side
    FROM technical_indicators
    WHERE indicator_type ILIKE 'sma' AND time_period IN (50, 200)
    GROUP BY stock_id, indicator_date
),
steps AS (
    SELECT *, side - lag(side) OVER (PARTITION BY stock_id ORDER BY indicator_date) AS step
    FROM days
)
SELECT
    symbol,
    indicator_date,
    sma_50,
    sma_200,
    CASE step
        WHEN 2 THEN 'Golden Cross (Bullish)'
        WHEN -2 THEN 'Death Cross (Bearish)'
        ELSE 'No Cross'
    END AS crossover_signal
FROM steps
JOIN stocks USING (stock_id)
WHERE step IS NOT NULL AND indicator_date >= DATE '2025-04-01'
