SELECT greatest(
    0,
    (SELECT max(stock_id) FROM stocks),
    (SELECT max(stock_id) FROM daily_prices),
    (SELECT max(stock_id) FROM technical_indicators),
    (SELECT max(stock_id) FROM market_overview)
)
