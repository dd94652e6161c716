SELECT
    job_name,
    start_time::DATE AS run_date,
    count(*) AS total_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    count(*) FILTER (status = 'RUNNING') AS unfinished_runs,
    sum(coalesce(records_processed, 0))::BIGINT AS records_processed,
    sum(coalesce(records_rejected, 0))::BIGINT AS records_rejected,
    max(duration_seconds) AS max_duration_seconds
FROM etl_execution_log
GROUP BY ALL
