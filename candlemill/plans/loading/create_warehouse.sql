SELECT table_name AS object_name, 'TABLE' AS object_type, record_count AS row_count
FROM ${table_counts}
UNION ALL SELECT 'vw_latest_prices', 'VIEW', count(*) FROM ${latest_prices}
UNION ALL SELECT 'vw_stock_performance', 'VIEW', count(*) FROM ${stock_performance}
UNION ALL SELECT 'vw_etl_execution_summary', 'VIEW', count(*) FROM ${run_summary}
