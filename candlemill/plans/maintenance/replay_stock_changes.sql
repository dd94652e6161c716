WITH feed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY changed_at, change_id) AS turn,
        change_id NOT IN (SELECT change_id FROM ${overlong_texts}) AS is_sound
    FROM stock_changes
),
deletions AS (
    SELECT symbol, max(turn) AS deleted FROM feed WHERE change_type = 'DELETE' GROUP BY ALL
),
births AS (
    SELECT symbol, min(turn) AS born
    FROM feed
    LEFT JOIN deletions USING (symbol)
    WHERE change_type = 'INSERT' AND is_sound AND symbol IS NOT NULL
        AND coalesce(turn > deleted, symbol NOT IN (SELECT symbol FROM stocks))
    GROUP BY ALL
),
listed AS (
    SELECT *, 0 AS born FROM stocks ANTI JOIN deletions USING (symbol)
    UNION ALL BY NAME
    SELECT
        ${highest_stock_id} + row_number() OVER (ORDER BY born) AS stock_id,
        symbol, 'USD' AS currency, true AS is_active, TIMESTAMP '2025-07-15' AS created_at, born
    FROM births
),
settings AS (
    SELECT
        feed.symbol,
        arg_max([feed.company_name], turn) FILTER ('company_name' IN given_fields) AS company_name,
        arg_max([feed.sector], turn) FILTER ('sector' IN given_fields) AS sector,
        arg_max([feed.industry], turn) FILTER ('industry' IN given_fields) AS industry,
        arg_max([feed.exchange], turn) FILTER ('exchange' IN given_fields) AS exchange,
        arg_max([feed.currency], turn) FILTER ('currency' IN given_fields) AS currency,
        arg_max([feed.is_active], turn) FILTER ('is_active' IN given_fields) AS is_active,
        TIMESTAMP '2025-07-15' AS updated_at
    FROM feed
    JOIN listed ON feed.symbol = listed.symbol
    WHERE turn = born OR (turn > born AND change_type = 'UPDATE' AND is_sound)
    GROUP BY ALL
)
SELECT
    stock_id,
    symbol,
    coalesce(settings.company_name, [listed.company_name])[1] AS company_name,
    coalesce(settings.sector, [listed.sector])[1] AS sector,
    coalesce(settings.industry, [listed.industry])[1] AS industry,
    coalesce(settings.exchange, [listed.exchange])[1] AS exchange,
    coalesce(settings.currency, [listed.currency])[1] AS currency,
    coalesce(settings.is_active, [listed.is_active])[1] AS is_active,
    created_at,
    coalesce(settings.updated_at, listed.updated_at) AS updated_at,
    born > 0 AS is_new,
    (SELECT count(*) FROM daily_prices WHERE stock_id = listed.stock_id) AS price_rows,
    (SELECT count(*) FROM technical_indicators WHERE stock_id = listed.stock_id) AS indicator_rows,
    (SELECT count(*) FROM market_overview WHERE stock_id = listed.stock_id) AS overview_rows
FROM listed
LEFT JOIN settings USING (symbol)
