WITH arrived AS (
    SELECT
        *,
        price_date < max(price_date) OVER (
            PARTITION BY stock_id ORDER BY created_at NULLS LAST, price_date
        ) AS is_late
    FROM daily_prices
),
series AS (FROM arrived WHERE NOT is_late)
SELECT stock_id, price_date, false AS is_late, sma_10, ema_12 FROM ${series_indicators}
UNION ALL
SELECT stock_id, price_date, true, NULL, NULL FROM arrived WHERE is_late
