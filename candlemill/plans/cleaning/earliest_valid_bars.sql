SELECT *
FROM ${valid_raw_bars}
QUALIFY row_number() OVER (
    PARTITION BY stock_id, price_date
    ORDER BY extraction_timestamp, open_price, high_price, low_price, close_price,
        volume NULLS LAST, symbol
) = 1
