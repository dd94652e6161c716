SELECT DISTINCT
    stock_id, price_date, count(*) OVER (PARTITION BY stock_id, price_date) AS duplicate_count
FROM raw_prices
QUALIFY duplicate_count > 1
