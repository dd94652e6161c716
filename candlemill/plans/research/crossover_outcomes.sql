SELECT
    stock_id,
    price_date,
    CASE sign(sma_50 - sma_200) - lag(sign(sma_50 - sma_200)) OVER history
        WHEN 2 THEN 'GOLDEN'
        WHEN -2 THEN 'DEATH'
    END AS cross_type,
    close_price,
    ((lead(c, 5) OVER history - c) / nullif(c, 0)) * 100 AS return_5_pct,
    ((lead(c, 20) OVER history - c) / nullif(c, 0)) * 100 AS return_20_pct
FROM (SELECT *, close_price::DOUBLE AS c FROM ${stored_bar_indicators})
WINDOW history AS (PARTITION BY stock_id ORDER BY t)
QUALIFY cross_type IS NOT NULL
