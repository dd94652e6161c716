WITH ends AS (
    SELECT
        stock_id,
        arg_min(close_price, t) FILTER (year(price_date) = 2025) AS ytd_open,
        arg_max(close_price, t) AS current_price,
        min(price_date) FILTER (year(price_date) = 2025) AS ytd_start_date,
        max(price_date) AS last_date,
        nullif(ytd_open::DECIMAL(38, 4) * 10000, 0)::HUGEINT AS base,
        ((current_price - ytd_open)::DECIMAL(38, 4) * 10000)::HUGEINT * 10000 AS gain
    FROM ${bars_with_returns}
    GROUP BY stock_id
)
SELECT
    symbol,
    company_name,
    ytd_open,
    current_price,
    ((2 * gain + sign(gain) * abs(base)) // (2 * base) * 0.01)::DECIMAL(22, 2) AS ytd_return_pct,
    ytd_start_date,
    last_date
FROM ends
JOIN stocks USING (stock_id)
WHERE ytd_start_date IS NOT NULL
