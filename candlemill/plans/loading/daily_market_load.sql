WITH raw_prices AS MATERIALIZED ${extract_daily_bars}
SELECT
    bar.stock_id,
    price_date,
    close_price,
    volume,
    daily_return,
    count(indicator_value) AS indicator_rows,
    max(indicator_value) FILTER (time_period = 50) AS sma_50,
    max(indicator_value) FILTER (series_type = 'signal') AS macd_signal,
    max(indicator_value) FILTER (indicator_type = 'RSI') AS rsi
FROM ${load_daily_prices} AS bar
LEFT JOIN ${load_indicators} AS loaded
    ON loaded.stock_id = bar.stock_id AND indicator_date = price_date
GROUP BY ALL
