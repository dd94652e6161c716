WITH pool AS MATERIALIZED (
    FROM raw_prices
    UNION ALL BY NAME SELECT * EXCLUDE (response_id) FROM ${extract_daily_bars}
    UNION ALL BY NAME FROM ${readable_staging_lines}
),
after_merge AS MATERIALIZED (WITH raw_prices AS (FROM pool) FROM ${merged_prices}),
affected AS (SELECT stock_id FROM after_merge WHERE outcome <> 'UNCHANGED'),
series AS (FROM after_merge SEMI JOIN affected USING (stock_id)),
per_bar AS (
    SELECT
        stock_id,
        price_date,
        list_count([
            sma_10, sma_20, sma_50, sma_200, ema_12, ema_26, macd_line, macd_signal,
            macd_histogram, rsi, bb_middle, bb_upper, bb_lower
        ]) AS value_count,
        sma_50::DECIMAL(15, 4) AS average,
        macd_signal::DECIMAL(15, 4) AS signal,
        rsi::DECIMAL(15, 4) AS strength
    FROM ${series_indicators}
    UNION ALL
    SELECT
        stock_id,
        indicator_date,
        1,
        if(label = 'SMA 50 close', indicator_value, NULL),
        if(label = 'MACD signal', indicator_value, NULL),
        if(label = 'RSI 14 close', indicator_value, NULL)
    FROM (
        SELECT *, concat_ws(' ', indicator_type, time_period, series_type) AS label
        FROM technical_indicators
    )
    ANTI JOIN affected USING (stock_id)
),
per_day AS (
    SELECT
        stock_id, price_date, sum(value_count)::BIGINT AS value_count,
        max(average) AS sma_50, max(signal) AS macd_signal, max(strength) AS rsi
    FROM per_bar
    GROUP BY ALL
)
SELECT
    stock_id, price_date, outcome, close_price, volume,
    TRY_CAST(daily_return AS DECIMAL(10, 6)) AS daily_return,
    coalesce(value_count, 0) AS indicator_rows,
    sma_50, macd_signal, rsi
FROM (WITH daily_prices AS (FROM after_merge) FROM ${bars_with_returns})
LEFT JOIN per_day USING (stock_id, price_date)
