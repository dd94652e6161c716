SELECT
    * EXCLUDE (symbol),
    concat_ws(
        ',',
        if(least(open_price, high_price, low_price, close_price) <= 0, 'chk_positive_prices', NULL),
        if(high_price < low_price, 'chk_high_low', NULL),
        if(high_price < open_price OR high_price < close_price, 'chk_high_is_highest', NULL),
        if(low_price > open_price OR low_price > close_price, 'chk_low_is_lowest', NULL),
        if(volume < 0, 'chk_positive_volume', NULL)
    ) AS broken_rules
FROM raw_prices
WHERE broken_rules <> ''
