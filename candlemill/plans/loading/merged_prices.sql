-- The price table after an upsert. An inserted bar is alone on its day, so it needs no price_id.
WITH incoming AS (
    SELECT
        stock_id,
        price_date,
        struct_pack(open_price, high_price, low_price, close_price, volume) AS offered
    FROM ${valid_raw_bars}
    SEMI JOIN stocks USING (stock_id)
    QUALIFY row_number() OVER (
        PARTITION BY stock_id, price_date
        ORDER BY extraction_timestamp DESC NULLS LAST, open_price, high_price, low_price,
            close_price, volume NULLS LAST
    ) = 1
),
merged AS (
    SELECT
        *,
        struct_pack(open_price, high_price, low_price, close_price, volume) AS held,
        CASE
            WHEN price_id IS NULL THEN 'INSERTED'
            WHEN offered IS NOT NULL AND offered IS DISTINCT FROM held THEN 'UPDATED'
            ELSE 'UNCHANGED'
        END AS outcome
    FROM daily_prices
    FULL JOIN incoming USING (stock_id, price_date)
)
SELECT
    price_id,
    stock_id,
    price_date,
    unnest(coalesce(offered, held)),
    adjusted_close,
    if(outcome = 'INSERTED', TIMESTAMP '2025-07-15', created_at) AS created_at,
    if(outcome = 'UNCHANGED', updated_at, TIMESTAMP '2025-07-15') AS updated_at,
    outcome
FROM merged
