SELECT
    job_name,
    date_trunc('month', start_time)::DATE AS run_month,
    count(DISTINCT execution_id) AS executions,
    count(DISTINCT execution_id) FILTER (quality_id IS NOT NULL) AS checked_executions,
    count(DISTINCT execution_id) FILTER (status = 'SUCCESS' AND records_failed > 0)
        AS silent_failures,
    count(quality_id) AS check_count,
    sum(coalesce(records_checked, 0))::BIGINT AS records_checked,
    sum(coalesce(records_failed, 0))::BIGINT AS records_failed
FROM etl_execution_log
LEFT JOIN data_quality_log USING (execution_id)
GROUP BY ALL
