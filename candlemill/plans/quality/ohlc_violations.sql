SELECT
    stock_id, stocks.symbol, price_date, open_price, high_price, low_price, close_price,
    extraction_timestamp
FROM raw_prices
JOIN stocks USING (stock_id)
WHERE high_price < list_max([open_price, low_price, close_price])
    OR low_price > list_min([open_price, close_price])
