SELECT
    job_name,
    count(*) AS total_runs,
    count(*) FILTER (status = 'SUCCESS') AS successful_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    ((20000 * successful_runs + total_runs) // (2 * total_runs) * 0.01)::DECIMAL(5, 2)
        AS success_rate_pct,
    -- Cut off after three decimals, a mean still rounds to two as the exact one does.
    (1000 * sum(duration_seconds) // count(duration_seconds) * 0.001)::DECIMAL(12, 2)
        AS avg_duration_sec,
    max(start_time) AS last_run
FROM etl_execution_log
GROUP BY job_name
