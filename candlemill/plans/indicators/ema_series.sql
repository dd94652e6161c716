SELECT stock_id, price_date, ema_12, ema_26 FROM ${stored_bar_indicators}
