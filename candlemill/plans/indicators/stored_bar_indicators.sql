WITH series AS (FROM daily_prices)
FROM ${series_indicators}
