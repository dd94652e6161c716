SELECT symbol, company_name, coalesce(bars, 0) AS trading_days, figures.* EXCLUDE (stock_id, bars)
FROM stocks
LEFT JOIN (
    SELECT
        stock_id,
        max(t) AS bars,
        arg_min(price_date, t) AS first_date,
        arg_max(price_date, t) AS last_date,
        mean(close_price) AS avg_price,
        min(low_price) AS period_low,
        max(high_price) AS period_high,
        mean(volume) AS avg_volume,
        mean(daily_return) AS avg_daily_return
    FROM ${bars_with_returns}
    GROUP BY ALL
) AS figures USING (stock_id)
WHERE is_active
