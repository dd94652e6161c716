WITH inserts AS (FROM stock_changes WHERE change_type = 'INSERT')
SELECT change_id, 'symbol' AS column_name, 'NOT_NULL' AS violation FROM inserts WHERE symbol IS NULL
UNION ALL
SELECT change_id, 'symbol', 'ALREADY_STORED' FROM inserts SEMI JOIN stocks USING (symbol)
UNION ALL
SELECT change_id, 'symbol', 'REPEATED' FROM inserts
QUALIFY count(symbol) OVER (PARTITION BY symbol) > 1
UNION ALL
SELECT change_id, column_name, 'TOO_LONG' FROM ${overlong_texts} SEMI JOIN inserts USING (change_id)
