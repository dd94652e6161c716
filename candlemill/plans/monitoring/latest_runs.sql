SELECT
    row_number() OVER (ORDER BY start_time DESC, execution_id)::INT AS list_position,
    execution_id, job_name, transformation_name, start_time, end_time, duration_seconds, status,
    records_processed, records_inserted, records_updated, records_rejected
FROM etl_execution_log
QUALIFY list_position <= 20
