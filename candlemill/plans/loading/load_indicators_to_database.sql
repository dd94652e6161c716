FROM technical_indicators
