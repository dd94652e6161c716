SELECT stock_id, price_date, macd_line, macd_signal, macd_histogram, macd_signal_interpretation
FROM ${stored_bar_indicators}
