FROM stocks ORDER BY symbol
