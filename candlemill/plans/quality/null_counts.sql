SELECT
    'daily_prices - ' || unnest(['open_price', 'close_price', 'volume']) AS check_name,
    count(*) - unnest([count(open_price), count(close_price), count(volume)]) AS null_count
FROM daily_prices
