WITH returns AS (
    SELECT
        stock_id,
        symbol,
        least(greatest(return_pct, -25), 25) AS own,
        mean(own) OVER (PARTITION BY price_date) AS market
    FROM ${bars_with_returns}
    JOIN stocks USING (stock_id)
    WHERE return_pct IS NOT NULL
)
SELECT
    stock_id,
    symbol,
    count(*) AS return_count,
    if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
    mean(own) - beta * mean(market) AS alpha,
    if(beta IS NOT NULL AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM returns
GROUP BY stock_id, symbol
HAVING count(*) >= 20
