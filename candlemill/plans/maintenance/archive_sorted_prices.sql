SELECT
    year(price_date)::INT AS price_year,
    count(*) AS bar_count,
    count(DISTINCT stock_id) AS stock_count,
    min(price_date) AS first_date,
    max(price_date) AS last_date,
    sum(close_price) AS close_total,
    sum(volume)::DECIMAL(38, 0) AS volume_total
FROM daily_prices
GROUP BY ALL
