-- Every reply with its series, and the reason if it is unusable.
SELECT
    * EXCLUDE (body),
    body -> '$."Time Series (Daily)"' AS series,
    CASE
        WHEN http_status_code IS DISTINCT FROM 200 THEN 'BAD_STATUS'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'NOT_JSON'
        WHEN json_type(series) IS DISTINCT FROM 'OBJECT' THEN 'NO_SERIES'
        WHEN len(json_keys(series)) = 0 THEN 'EMPTY_SERIES'
    END AS reason
FROM (SELECT *, TRY_CAST(json_response AS JSON) AS body FROM api_responses)
