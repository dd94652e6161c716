WITH accepted AS (
    FROM stock_changes
    ANTI JOIN ${overlong_texts} USING (change_id)
    ANTI JOIN stocks USING (symbol)
    WHERE change_type = 'INSERT' AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY changed_at, change_id) = 1
)
FROM stocks
UNION ALL
SELECT
    ${highest_stock_id} + row_number() OVER (ORDER BY changed_at, change_id),
    symbol,
    if('company_name' IN given_fields, company_name, NULL),
    if('sector' IN given_fields, sector, NULL),
    if('industry' IN given_fields, industry, NULL),
    if('exchange' IN given_fields, exchange, NULL),
    if('currency' IN given_fields, currency, 'USD'),
    if('is_active' IN given_fields, is_active, true),
    TIMESTAMP '2025-07-15',
    TIMESTAMP '2025-07-15'
FROM accepted
