WITH applied AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM stock_changes
    ANTI JOIN (FROM ${overlong_texts} WHERE column_name <> 'symbol') USING (change_id)
    WHERE change_type = 'UPDATE'
),
last_set AS (
    SELECT
        symbol,
        arg_max([company_name], turn) FILTER ('company_name' IN given_fields) AS new_name,
        arg_max([sector], turn) FILTER ('sector' IN given_fields) AS new_sector,
        arg_max([industry], turn) FILTER ('industry' IN given_fields) AS new_industry,
        arg_max([exchange], turn) FILTER ('exchange' IN given_fields) AS new_exchange,
        arg_max([currency], turn) FILTER ('currency' IN given_fields) AS new_currency,
        arg_max([is_active], turn) FILTER ('is_active' IN given_fields) AS new_state,
        TIMESTAMP '2025-07-15' AS stamp
    FROM applied
    GROUP BY symbol
)
SELECT
    stocks.* REPLACE (
        coalesce(new_name, [company_name])[1] AS company_name,
        coalesce(new_sector, [sector])[1] AS sector,
        coalesce(new_industry, [industry])[1] AS industry,
        coalesce(new_exchange, [exchange])[1] AS exchange,
        coalesce(new_currency, [currency])[1] AS currency,
        coalesce(new_state, [is_active])[1] AS is_active,
        coalesce(stamp, updated_at) AS updated_at
    )
FROM stocks
LEFT JOIN last_set USING (symbol)
