SELECT * EXCLUDE (t) FROM ${stored_bar_indicators}
