SELECT stock_id, price_date, rsi, rsi_signal FROM ${stored_bar_indicators}
