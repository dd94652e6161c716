WITH days AS (
    SELECT
        response_id,
        stock_id,
        symbol,
        extraction_timestamp,
        unnest(json_keys(series)) AS price_date,
        unnest(json_extract(series, '$.*')) AS entry,
        generate_subscripts(json_keys(series), 1) AS place
    FROM ${classified_replies}
    WHERE reason IS NULL AND stock_id IN (SELECT stock_id FROM stocks WHERE is_active)
)
SELECT
    response_id,
    stock_id,
    symbol,
    price_date,
    TRY_CAST(entry ->> '$."1. open"' AS DECIMAL(15, 4)) AS open_price,
    TRY_CAST(entry ->> '$."2. high"' AS DECIMAL(15, 4)) AS high_price,
    TRY_CAST(entry ->> '$."3. low"' AS DECIMAL(15, 4)) AS low_price,
    TRY_CAST(entry ->> '$."4. close"' AS DECIMAL(15, 4)) AS close_price,
    TRY_CAST(regexp_extract(entry ->> '$."5. volume"', '^[+-]?[0-9]+$') AS BIGINT) AS volume,
    extraction_timestamp
FROM days
QUALIFY place = max(place) OVER (PARTITION BY response_id, price_date)
