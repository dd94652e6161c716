-- Every stored bar with its place in its stock's history, and its changes and returns.
SELECT
    * EXCLUDE (o, spread, c, p),
    CASE WHEN p > 0 THEN ((c - p) / p) * 100 END AS return_pct,
    floor((c - o) * 1e4 + 0.5) / 1e4 AS price_change,
    floor(((c - o) / nullif(o, 0)) * 100 * 1e4 + 0.5) / 1e4 AS price_change_pct,
    floor(spread * 1e4 + 0.5) / 1e4 AS intraday_range,
    floor((spread / nullif(o, 0)) * 100 * 1e4 + 0.5) / 1e4 AS intraday_range_pct,
    coalesce(floor(return_pct * 1e4 + 0.5) / 1e4, 0) AS daily_return
FROM (
    SELECT
        COLUMNS(lambda name: name NOT IN ('daily_return', 'price_change', 'price_change_pct')),
        row_number() OVER history AS t,
        count(*) OVER (PARTITION BY stock_id) - t AS bars_after,
        lag(close_price) OVER history AS previous_close,
        open_price::DOUBLE AS o,
        high_price::DOUBLE - low_price::DOUBLE AS spread,
        close_price::DOUBLE AS c,
        previous_close::DOUBLE AS p
    FROM daily_prices
    WINDOW history AS (PARTITION BY stock_id ORDER BY price_date, price_id)
)
