-- All columns but price_id, which is generated for the inserted rows.
SELECT * EXCLUDE (price_id) FROM ${merged_prices}
