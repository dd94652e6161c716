WITH newest AS (
    SELECT
        symbol, sector, price_date,
        trend_signal, cross_signal, macd_signal_interpretation, rsi_signal, bb_position,
        [trend_signal, cross_signal, macd_signal_interpretation, rsi_signal, bb_position] AS signals
    FROM ${stored_bar_indicators}
    JOIN stocks USING (stock_id)
    WHERE is_active
    QUALIFY t = max(t) OVER (PARTITION BY stock_id)
)
SELECT
    * EXCLUDE (signals),
    (
        len([s FOR s IN signals IF s IN ('BULLISH', 'GOLDEN_CROSS', 'OVERSOLD', 'BELOW_LOWER')])
        - len([s FOR s IN signals IF s IN ('BEARISH', 'DEATH_CROSS', 'OVERBOUGHT', 'ABOVE_UPPER')])
    )::INT AS score,
    rank() OVER (PARTITION BY sector ORDER BY score DESC)::INT AS sector_rank
FROM newest
