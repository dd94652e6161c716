SELECT
    stock_id,
    symbol,
    company_name,
    'https://quotes.example/query?function=TIME_SERIES_DAILY&symbol='
        || replace(replace(replace(url_encode(symbol), '%20', '+'), '%2A', '*'), '~', '%7E')
        || '&outputsize=compact' AS api_url,
    TIMESTAMP '2025-07-15' AS extraction_timestamp,
    'TIME_SERIES_DAILY' AS api_function_type,
    'extract' AS transformation_name
FROM stocks
WHERE is_active
