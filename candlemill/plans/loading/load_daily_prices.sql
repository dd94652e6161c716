-- All columns but the generated price_id.
SELECT *
FROM (
    SELECT
        stock_id,
        price_date,
        open_price::DECIMAL(15, 4) AS open_price,
        high_price::DECIMAL(15, 4) AS high_price,
        low_price::DECIMAL(15, 4) AS low_price,
        close_price::DECIMAL(15, 4) AS close_price,
        NULL::DECIMAL(15, 4) AS adjusted_close,
        volume,
        TRY_CAST(daily_return AS DECIMAL(10, 6)) AS daily_return,
        price_change::DECIMAL(15, 4) AS price_change,
        TRY_CAST(price_change_pct AS DECIMAL(10, 4)) AS price_change_pct,
        TIMESTAMP '2025-07-15' AS created_at,
        TIMESTAMP '2025-07-15' AS updated_at
    FROM ${clean_daily_bars}
    SEMI JOIN stocks USING (stock_id)
)
WHERE daily_return IS NOT NULL AND price_change_pct IS NOT NULL
