WITH known AS (
    SELECT
        overview_id,
        snapshot.stock_id,
        overview_date,
        high_price,
        low_price,
        (close_price::DECIMAL(38, 4) * 10000)::HUGEINT AS units,
        price_date > overview_date - 364 AS in_year,
        row_number() OVER (PARTITION BY overview_id ORDER BY price_date DESC, price_id DESC) AS age
    FROM market_overview AS snapshot
    LEFT JOIN daily_prices AS bar
        ON bar.stock_id = snapshot.stock_id AND price_date <= overview_date
),
totals AS (
    SELECT
        overview_id,
        stock_id,
        overview_date,
        max(high_price) FILTER (in_year) AS week_52_high,
        min(low_price) FILTER (in_year) AS week_52_low,
        sum(units) FILTER (age <= 50) AS short,
        count(*) FILTER (age <= 50) AS few,
        sum(units) FILTER (age <= 200) AS long,
        count(*) FILTER (age <= 200) AS many
    FROM known
    GROUP BY ALL
)
SELECT
    * EXCLUDE (short, few, long, many),
    ((2 * short + sign(short) * few) // (2 * few) * 0.0001)::DECIMAL(15, 4) AS moving_avg_50,
    ((2 * long + sign(long) * many) // (2 * many) * 0.0001)::DECIMAL(15, 4) AS moving_avg_200,
    TIMESTAMP '2025-07-15' AS updated_at
FROM totals
