-- All columns but the generated indicator_id.
SELECT * EXCLUDE (reason) REPLACE (indicator_value::DECIMAL(15, 4) AS indicator_value)
FROM ${labelled_indicator_values}
WHERE reason IS NULL
