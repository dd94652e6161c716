WITH fields AS (
    SELECT list_transform(
        regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
    ) AS f
    FROM staging_lines
),
typed AS (
    SELECT
        f,
        [
            TRY_CAST(regexp_extract(replace(x, '.', ''), '^-?\d+$') AS BIGINT)
            FOR x IN [f[1], f[8]]
        ] AS wholes,
        [
            TRY_CAST(regexp_extract(replace(x, ',', ''), '^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(15, 4))
            FOR x IN f[4:7]
        ] AS prices,
        try_strptime(f[9], '%Y/%m/%d %H:%M:%S.%g') AS fetched
    FROM fields
    WHERE len(f) = 9
)
SELECT
    wholes[1] AS stock_id, f[2] AS symbol, f[3] AS price_date, prices[1] AS open_price,
    prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price, wholes[2] AS volume,
    fetched AS extraction_timestamp
FROM typed
WHERE list_count(f)
    = list_count(wholes) + list_count(f[2:3]) + list_count(prices) + list_count([fetched])
