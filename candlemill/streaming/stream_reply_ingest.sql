WITH delivered AS (
    SELECT stock_id, count(*) AS bars, count(DISTINCT price_date) AS days
    FROM ${extract_daily_bars}
    GROUP BY ALL
)
SELECT
    stock_id,
    count(*) - count(reason) AS good_replies,
    count(reason) AS failed_replies,
    coalesce(max(bars), 0) AS bar_count,
    coalesce(max(days), 0) AS day_count,
    max(extraction_timestamp) FILTER (reason IS NULL) AS last_good_extraction
FROM ${classified_replies}
LEFT JOIN delivered USING (stock_id)
WHERE stock_id IN (SELECT stock_id FROM stocks WHERE is_active)
GROUP BY stock_id
