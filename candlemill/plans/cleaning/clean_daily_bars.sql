WITH bars AS (
    SELECT
        * REPLACE (
            open_price::DOUBLE AS open_price,
            high_price::DOUBLE AS high_price,
            low_price::DOUBLE AS low_price,
            close_price::DOUBLE AS close_price
        ),
        lag(close_price::DOUBLE) OVER (PARTITION BY stock_id ORDER BY price_date) AS p
    FROM ${earliest_valid_bars}
)
SELECT
    * EXCLUDE (p, extraction_timestamp),
    floor((close_price - open_price) * 1e4 + 0.5) / 1e4 AS price_change,
    floor(((close_price - open_price) / open_price) * 100 * 1e4 + 0.5) / 1e4 AS price_change_pct,
    coalesce(floor(((close_price - p) / p) * 100 * 1e4 + 0.5) / 1e4, 0) AS daily_return,
    extraction_timestamp
FROM bars
