-- Cash and shares are carried from bar to bar, as a trader would.
WITH RECURSIVE orders AS MATERIALIZED (
    SELECT
        stock_id, signal_name, t, close_price::DOUBLE AS close,
        lag(reading) OVER (PARTITION BY stock_id, signal_name ORDER BY t) AS ordered
    FROM (FROM ${stored_bar_indicators} QUALIFY min(close_price) OVER (PARTITION BY stock_id) > 0)
    UNPIVOT INCLUDE NULLS (
        reading FOR signal_name IN (
            trend_signal, cross_signal, macd_signal_interpretation, rsi_signal, bb_position
        )
    )
),
book AS (
    SELECT
        stock_id, signal_name, t, close,
        false AS buys, false AS sells, 1e0 AS cash, 0e0 AS shares, 0e0 AS paid
    FROM orders
    WHERE t = 1
    UNION ALL
    SELECT
        o.stock_id, o.signal_name, o.t, o.close,
        (ordered IN ('BULLISH', 'GOLDEN_CROSS', 'OVERSOLD', 'BELOW_LOWER') AND cash > 0) IS TRUE AS b,
        (ordered IN ('BEARISH', 'DEATH_CROSS', 'OVERBOUGHT', 'ABOVE_UPPER') AND cash = 0) IS TRUE AS s,
        CASE WHEN b THEN 0 WHEN s THEN shares * o.close ELSE cash END,
        CASE WHEN b THEN cash / o.close WHEN s THEN 0 ELSE shares END,
        if(b, o.close, paid)
    FROM book
    JOIN orders AS o
        ON o.stock_id = book.stock_id AND o.signal_name = book.signal_name AND o.t = book.t + 1
)
SELECT
    stock_id,
    signal_name,
    count(*) FILTER (buys) AS trades,
    count(*) FILTER (sells AND close > paid) AS winning_trades,
    arg_max(shares > 0, t) AS is_holding,
    arg_max(wealth, t) AS final_wealth,
    min(wealth / peak) AS worst_peak_ratio,
    arg_max(close, t) / arg_min(close, t) AS hold_wealth
FROM (
    SELECT
        *,
        cash + shares * close AS wealth,
        max(wealth) OVER (PARTITION BY stock_id, signal_name ORDER BY t) AS peak
    FROM book
)
GROUP BY ALL
