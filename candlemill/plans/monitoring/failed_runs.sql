SELECT
    row_number() OVER (ORDER BY start_time DESC, execution_id)::INT AS list_position,
    execution_id, job_name, transformation_name, start_time, duration_seconds, error_message
FROM etl_execution_log
WHERE status = 'FAILED'
QUALIFY list_position <= 10
