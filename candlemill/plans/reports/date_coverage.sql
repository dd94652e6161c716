SELECT
    symbol,
    list_min(days) AS first_date,
    list_max(days) AS last_date,
    coalesce(len(days), 0) AS trading_days,
    (last_date - first_date)::INT AS date_range_days
FROM stocks
LEFT JOIN (SELECT stock_id, list(DISTINCT price_date) AS days FROM daily_prices GROUP BY ALL)
    USING (stock_id)
