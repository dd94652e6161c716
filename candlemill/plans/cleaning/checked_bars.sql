-- Every raw bar with the outcome of the five rules that are always on.
SELECT
    * EXCLUDE (o, h, l, c),
    coalesce(regexp_full_match(symbol, '[A-Z]{1,5}'), false) AS is_valid_symbol,
    coalesce(
        regexp_full_match(price_date, '\d{4}-\d\d-\d\d')
            AND TRY_CAST(price_date AS DATE) >= DATE '0001-01-01',
        false
    ) AS is_valid_date,
    o > 0 AND h > 0 AND l > 0 AND c > 0 AS is_positive_prices,
    h = greatest(o, h, l, c) AND l = least(o, h, l, c) AS is_valid_ohlc_relationship,
    volume IS NULL OR volume >= 0 AS is_valid_volume,
    is_valid_symbol AND is_valid_date AND is_positive_prices
        AND is_valid_ohlc_relationship AND is_valid_volume AS is_valid
FROM (
    SELECT
        *,
        coalesce(open_price, 0) AS o,
        coalesce(high_price, 0) AS h,
        coalesce(low_price, 0) AS l,
        coalesce(close_price, 0) AS c
    FROM raw_prices
)
