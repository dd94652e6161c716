SELECT
    stock_id,
    price_date,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS version_count,
    count(DISTINCT extraction_timestamp) AS extraction_count,
    first(close_price ORDER BY extraction_timestamp, close_price) AS first_close,
    first(close_price ORDER BY extraction_timestamp DESC, close_price) AS last_close,
    (max(close_price) - min(close_price))::DECIMAL(15, 4) AS close_spread
FROM ${valid_raw_bars}
GROUP BY ALL
HAVING version_count > 1
