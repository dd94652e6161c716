WITH found AS (
    FROM ${comparison_dashboard} WHERE concat_ws(' ', *COLUMNS(*)) ILIKE '%up%'
)
SELECT
    row_number() OVER (
        ORDER BY replace(volume_text, ',', '')::BIGINT DESC NULLS FIRST, symbol
    ) AS sort_position,
    symbol,
    company,
    volume_text,
    direction
FROM found
