SELECT
    job_name,
    count(*) AS total_executions,
    count(*) FILTER (status = 'SUCCESS') AS successful_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    mean(duration_seconds) AS avg_duration_seconds,
    max(start_time) AS last_execution,
    sum(records_processed)::BIGINT AS total_records_processed
FROM etl_execution_log
GROUP BY ALL
