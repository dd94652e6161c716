SELECT
    stock_id,
    mean(clamped) AS avg_return,
    stddev_samp(clamped) AS volatility,
    ln(1 + mean(if(volume > 0, volume, 0))) AS log_volume
FROM (SELECT *, sign(return_pct) * least(abs(return_pct), 25) AS clamped FROM ${bars_with_returns})
GROUP BY ALL
HAVING count(clamped) >= 20
