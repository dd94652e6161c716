SELECT
    stock_id,
    symbol,
    price_date,
    extraction_timestamp,
    is_valid_symbol,
    is_valid_date,
    coalesce(
        regexp_full_match(price_date, '202[0-6]-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])'), false
    ) AS is_valid_date_range,
    coalesce(close_price > 0, false) AS is_valid_price_format,
    is_positive_prices,
    is_valid_ohlc_relationship,
    is_valid_volume,
    is_valid AND is_valid_date_range AS is_valid_row
FROM ${checked_bars}
