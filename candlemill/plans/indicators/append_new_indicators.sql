WITH fresh AS MATERIALIZED (
    SELECT stock_id, price_date, close_price
    FROM ${earliest_valid_bars} AS incoming
    WHERE NOT EXISTS (
        FROM daily_prices AS stored
        WHERE stored.stock_id = incoming.stock_id AND stored.price_date >= incoming.price_date
    )
),
series AS (FROM daily_prices UNION ALL BY NAME FROM fresh)
SELECT
    stock_id, price_date, close_price, sma_50, sma_200, ema_12, ema_26,
    macd_line, macd_signal, rsi, bb_upper, bb_lower
FROM ${series_indicators}
SEMI JOIN fresh USING (stock_id, price_date)
