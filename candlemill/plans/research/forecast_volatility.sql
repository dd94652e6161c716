WITH spreads AS (
    SELECT
        stock_id,
        symbol,
        sector,
        t,
        CASE WHEN count(*) OVER past = 20 THEN stddev_samp(return_pct) OVER past END AS v,
        CASE WHEN count(*) OVER ahead = 20 THEN stddev_samp(return_pct) OVER ahead END AS w
    FROM ${bars_with_returns}
    JOIN stocks USING (stock_id)
    WHERE return_pct IS NOT NULL
    WINDOW past AS (PARTITION BY stock_id ORDER BY t ROWS 19 PRECEDING),
        ahead AS (PARTITION BY stock_id ORDER BY t ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
),
fits AS (
    SELECT
        sector,
        count(*) AS pairs,
        CASE WHEN max(v) > min(v) * (1 + 1e-9) THEN regr_intercept(ln(w), ln(v)) END AS intercept,
        CASE WHEN max(v) > min(v) * (1 + 1e-9) THEN regr_slope(ln(w), ln(v)) END AS slope
    FROM spreads
    WHERE v > 1e-6 AND w > 1e-6
    GROUP BY sector
)
SELECT
    symbol,
    spreads.sector,
    coalesce(pairs, 0) AS training_rows,
    intercept,
    slope,
    v AS recent_volatility,
    CASE WHEN v > 1e-6 THEN exp(intercept + slope * ln(v)) END AS forecast
FROM spreads
LEFT JOIN fits ON fits.sector IS NOT DISTINCT FROM spreads.sector
WHERE v IS NOT NULL
QUALIFY t = max(t) OVER (PARTITION BY stock_id)
