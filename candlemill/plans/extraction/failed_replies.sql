SELECT
    response_id,
    stock_id,
    symbol,
    extraction_timestamp,
    http_status_code,
    reason,
    bool_or(reason IS NULL) OVER (PARTITION BY stock_id) AS has_good_reply
FROM ${classified_replies}
QUALIFY reason IS NOT NULL
