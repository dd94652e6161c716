WITH after_merge AS MATERIALIZED ${merged_prices}
FROM (
    WITH daily_prices AS (FROM after_merge)
    SELECT
        lookup_id, moving_average, price_date, close_price, daily_return, trading_days, avg_price
    FROM price_lookups
    JOIN ${moving_average_asof} AS averages USING (lookup_id)
    LEFT JOIN ${latest_prices} AS latest USING (symbol)
    LEFT JOIN ${stock_performance} AS performance USING (symbol)
)
