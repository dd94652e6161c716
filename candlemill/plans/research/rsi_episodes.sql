WITH marked AS (
    SELECT
        *,
        rsi_signal IS DISTINCT FROM lag(rsi_signal) OVER (PARTITION BY stock_id ORDER BY t)
            AS starts,
        t = max(t) OVER (PARTITION BY stock_id) AS is_last
    FROM ${stored_bar_indicators}
)
SELECT
    stock_id,
    rsi_signal,
    min(price_date) AS start_date,
    max(price_date) AS end_date,
    count(*) AS bar_count,
    arg_max(rsi, abs(rsi - 50)) AS extreme_rsi,
    bool_or(is_last) AS is_open
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY stock_id ORDER BY t) AS spell FROM marked)
WHERE rsi_signal <> 'NEUTRAL'
GROUP BY stock_id, rsi_signal, spell
