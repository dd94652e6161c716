SELECT
    symbol AS series_name,
    price_date,
    epoch_ms(price_date::TIMESTAMP) AS epoch_ms,
    close_price::DOUBLE AS close_value
FROM daily_prices
JOIN stocks USING (stock_id)
WHERE is_active AND price_date >= DATE '2025-06-16'
