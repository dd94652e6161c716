SELECT stock_id, price_date, bb_middle, bb_upper, bb_lower, bb_width, bb_position
FROM ${stored_bar_indicators}
