SELECT
    sector,
    price_date,
    count(*) AS stock_count,
    count(*) FILTER (return_pct > 0) AS advancers,
    count(*) FILTER (return_pct < 0) AS decliners,
    mean(return_pct) AS avg_return,
    count(*) FILTER (t >= 50) AS with_sma_50,
    count(*) FILTER (t >= 50 AND close_price * 50 > total) AS above_sma_50
FROM (
    SELECT *, sum(close_price) OVER (PARTITION BY stock_id ORDER BY t ROWS 49 PRECEDING) AS total
    FROM ${bars_with_returns}
)
JOIN stocks USING (stock_id)
GROUP BY ALL
