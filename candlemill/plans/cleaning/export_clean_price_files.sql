SELECT
    stock_id,
    price_date,
    concat_ws(
        ';',
        stock_id,
        symbol,
        strftime(price_date, '%Y-%m-%d'),
        array_to_string(
            list_transform(
                [open_price, high_price, low_price, close_price],
                lambda x: regexp_replace(printf('%.4f', x), '\.?0*$', '')
            ),
            ';'
        ),
        coalesce(volume::VARCHAR, ''),
        array_to_string(
            list_transform(
                [price_change, price_change_pct, daily_return],
                lambda x: regexp_replace(printf('%.4f', x), '\.(\d+?)0*$', ',\1')
            ),
            ';'
        ),
        strftime(extraction_timestamp, '%Y/%m/%d %H:%M:%S.%g')
    ) AS line_text
FROM ${clean_daily_bars}
