FROM ${earliest_valid_bars}
