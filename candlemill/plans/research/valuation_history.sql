SELECT
    bar.stock_id,
    price_date,
    overview_date,
    close_price::DOUBLE * shares_outstanding AS market_value,
    CASE WHEN eps > 0 THEN close_price::DOUBLE / eps END AS price_to_earnings,
    CASE WHEN close_price > 0 THEN 100e0 * dividend_per_share / close_price END
        AS dividend_yield_pct
FROM daily_prices AS bar
LEFT JOIN market_overview AS snapshot
    ON snapshot.stock_id = bar.stock_id AND overview_date <= price_date
QUALIFY row_number() OVER (PARTITION BY price_id ORDER BY overview_date DESC, overview_id DESC) = 1
