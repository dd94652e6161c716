WITH clean AS MATERIALIZED ${clean_daily_bars},
series AS (SELECT *, 0 AS price_id FROM clean)
SELECT clean.*, computed.* EXCLUDE (stock_id, price_date, t, close_price)
FROM clean
JOIN ${series_indicators} AS computed USING (stock_id, price_date)
