WITH series AS MATERIALIZED ${apply_price_corrections},
affected AS (
    SELECT series.stock_id, min(series.price_date) AS first_changed_date
    FROM series
    JOIN daily_prices AS stored USING (price_id)
    WHERE series.close_price <> stored.close_price
    GROUP BY ALL
)
SELECT
    stock_id, price_date, first_changed_date, close_price, sma_50, sma_200, ema_12, ema_26,
    macd_line, macd_signal, rsi, bb_upper, bb_lower
FROM ${series_indicators}
JOIN affected USING (stock_id)
WHERE price_date >= first_changed_date
