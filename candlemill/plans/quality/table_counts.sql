FROM (
    VALUES
        ('stocks', (SELECT count(*) FROM stocks)),
        ('daily_prices', (SELECT count(*) FROM daily_prices)),
        ('technical_indicators', (SELECT count(*) FROM technical_indicators)),
        ('market_overview', (SELECT count(*) FROM market_overview)),
        ('etl_execution_log', (SELECT count(*) FROM etl_execution_log)),
        ('data_quality_log', (SELECT count(*) FROM data_quality_log))
) AS counts (table_name, record_count)
