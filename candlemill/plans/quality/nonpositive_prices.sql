SELECT
    stock_id, stocks.symbol, price_date, open_price, high_price, low_price, close_price,
    extraction_timestamp
FROM raw_prices
JOIN stocks USING (stock_id)
WHERE list_min([open_price, high_price, low_price, close_price]) <= 0
