SELECT
    start_time::DATE AS execution_date,
    count(*) AS total_runs,
    count(*) FILTER (status = 'SUCCESS') AS successful_runs,
    sum(records_processed)::BIGINT AS total_records,
    (1000 * sum(duration_seconds) // count(duration_seconds) * 0.001)::DECIMAL(12, 2)
        AS avg_duration_sec
FROM etl_execution_log
WHERE start_time >= TIMESTAMP '2025-05-31'
GROUP BY ALL
