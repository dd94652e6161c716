SELECT * EXCLUDE (direction) REPLACE (nullif(symbol, '') AS symbol, nullif(company, '') AS company)
FROM ${comparison_dashboard}
