SELECT
    loaded.* REPLACE (
        replace(lower(indicator_type), 'bollinger', 'bb') AS indicator_type,
        CASE WHEN indicator_type IN ('SMA', 'EMA') THEN time_period END AS time_period,
        'close' AS series_type
    )
FROM ${load_indicators} AS loaded, unnest(range(if(indicator_type = 'RSI', 2, 1)))
