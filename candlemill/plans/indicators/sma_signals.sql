SELECT stock_id, price_date, sma_10, sma_20, sma_50, sma_200, trend_signal, cross_signal
FROM ${stored_bar_indicators}
