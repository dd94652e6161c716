SELECT
    table_name, execution_id, job_name, transformation_name, start_time, end_time,
    duration_seconds, status, 'chk_execution_duration' AS broken_rules
FROM (
    SELECT 'etl_execution_log' AS table_name, * FROM etl_execution_log
    UNION ALL BY NAME
    SELECT 'staged_runs' AS table_name, * FROM staged_runs
)
WHERE duration_seconds < 0
