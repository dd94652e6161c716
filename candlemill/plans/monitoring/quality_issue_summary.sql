SELECT
    table_name,
    check_type,
    count(*) AS check_count,
    sum(records_checked)::BIGINT AS total_records_checked,
    sum(records_failed)::BIGINT AS total_records_failed,
    ((1000 * sum(failure_percentage))::HUGEINT // count(failure_percentage) * 0.001)::DECIMAL(5, 2)
        AS avg_failure_pct,
    max(check_timestamp) AS last_check
FROM data_quality_log
GROUP BY ALL
