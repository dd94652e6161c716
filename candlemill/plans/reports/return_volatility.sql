-- Returns are counted in whole ten-thousandths, so that all sums are exact.
WITH totals AS (
    SELECT
        stock_id,
        count(*) AS n,
        sum(units) AS total,
        sum(units * units) AS squares,
        min(units) AS worst,
        max(units) AS best
    FROM (SELECT *, round(daily_return * 1e4)::HUGEINT AS units FROM ${bars_with_returns})
    WHERE price_date >= DATE '2025-04-01'
    GROUP BY ALL
)
SELECT
    symbol,
    company_name,
    n AS trading_days,
    ((2 * total + sign(total) * n) // (2 * n) * 0.0001)::DECIMAL(24, 4) AS avg_return,
    (round(sqrt((n * squares - total * total) / nullif(n * (n - 1), 0)))::HUGEINT * 0.0001)
        ::DECIMAL(24, 4) AS volatility,
    (worst * 0.0001)::DECIMAL(24, 4) AS worst_day,
    (best * 0.0001)::DECIMAL(24, 4) AS best_day
FROM totals
JOIN stocks USING (stock_id)
