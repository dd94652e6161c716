SELECT
    symbol,
    company_name AS company,
    round(close_price, 2)::VARCHAR AS price_text,
    round(open_price, 2)::VARCHAR AS open_text,
    round(high_price, 2)::VARCHAR AS high_text,
    round(low_price, 2)::VARCHAR AS low_text,
    round(price_change_pct::DECIMAL(30, 4), 2)::VARCHAR AS change_text,
    round(daily_return::DECIMAL(30, 4), 2)::VARCHAR AS return_text,
    coalesce(round(rsi_value, 1)::VARCHAR, 'N/A') AS rsi_text,
    format('{:,}', volume) AS volume_text,
    strftime(price_date, '%d/%m/%Y') AS date_text,
    if(price_change_pct >= 0, 'up', 'down') AS direction
FROM ${comparison_table}
