SELECT
    stock_id,
    symbol,
    price_date,
    close_price,
    if(is_valid_symbol, '', 'Invalid symbol format; ')
        || if(is_positive_prices, '', 'Negative/zero prices; ')
        || if(is_valid_ohlc_relationship, '', 'Invalid OHLC relationship; ')
        || if(is_valid_volume, '', 'Invalid volume; ')
        || if(is_valid_date, '', 'Invalid date; ') AS validation_message
FROM ${checked_bars}
WHERE NOT is_valid
