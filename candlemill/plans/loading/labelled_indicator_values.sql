-- Every value of the wide table with its labels, and the reason if it cannot be stored.
SELECT
    stock_id,
    price_date AS indicator_date,
    replace(upper(split_part(name, '_', 1)), 'BB', 'BOLLINGER') AS indicator_type,
    indicator_value,
    CASE indicator_type
        WHEN 'RSI' THEN 14
        WHEN 'BOLLINGER' THEN 20
        ELSE TRY_CAST(split_part(name, '_', 2) AS INT)
    END AS time_period,
    if(indicator_type IN ('MACD', 'BOLLINGER'), split_part(name, '_', 2), 'close') AS series_type,
    extraction_timestamp AS created_at,
    CASE
        WHEN indicator_value IS NULL THEN 'NULL_VALUE'
        WHEN stock_id NOT IN (SELECT stock_id FROM stocks) THEN 'UNKNOWN_STOCK'
        WHEN TRY_CAST(indicator_value AS DECIMAL(15, 4)) IS NULL THEN 'TOO_WIDE'
    END AS reason
FROM ${compute_indicator_table}
UNPIVOT INCLUDE NULLS (
    indicator_value FOR name IN (
        sma_10, sma_20, sma_50, sma_200, ema_12, ema_26, macd_line, macd_signal, macd_histogram,
        rsi, bb_middle, bb_upper, bb_lower
    )
)
