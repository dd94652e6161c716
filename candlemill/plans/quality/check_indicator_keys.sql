SELECT
    indicator_id,
    'stock_id,indicator_date,indicator_type,time_period,series_type' AS column_name,
    'REPEATED' AS violation
FROM technical_indicators
QUALIFY count(*) OVER (
    PARTITION BY stock_id, indicator_date, indicator_type, time_period, series_type
) > 1
UNION ALL
SELECT indicator_id, column_name, 'TOO_LONG'
FROM technical_indicators
UNPIVOT (content FOR column_name IN (indicator_type, series_type))
WHERE length(content) > 20
