-- Means are rounded in whole numbers: a / b, ties away from zero, is (2a + sign(a) b) // 2b.
WITH totals AS (
    SELECT
        stock_id,
        count(*) AS bars,
        nullif(count(volume), 0) AS volumes,
        sum(volume) AS shares,
        (sum(close_price) * 10000)::HUGEINT AS units
    FROM daily_prices
    WHERE price_date >= DATE '2025-05-31'
    GROUP BY ALL
),
means AS (
    SELECT
        symbol,
        company_name,
        bars AS trading_days,
        ((2 * shares + sign(shares) * volumes) // (2 * volumes))::BIGINT AS avg_volume,
        ((units + sign(units) * bars * 50) // (bars * 100) * 0.01)::DECIMAL(15, 2) AS avg_price
    FROM totals
    JOIN stocks USING (stock_id)
)
SELECT row_number() OVER (ORDER BY avg_volume DESC NULLS FIRST, symbol)::INT AS volume_rank, *
FROM means
QUALIFY volume_rank <= 10
