WITH returns AS (
    SELECT stock_id, industry, price_date, arg_max(return_pct, t) AS value
    FROM ${bars_with_returns}
    JOIN stocks USING (stock_id)
    WHERE is_active AND price_date >= DATE '2025-04-01' AND return_pct IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT
        own.stock_id, peer.stock_id AS peer_stock_id, industry,
        count(*) AS shared_days, corr(own.value, peer.value) AS correlation
    FROM returns AS own
    JOIN returns AS peer USING (industry, price_date)
    WHERE own.stock_id <> peer.stock_id
    GROUP BY ALL
    HAVING count(*) >= 20 AND min(own.value) < max(own.value) AND min(peer.value) < max(peer.value)
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY stock_id ORDER BY round(correlation, 9) DESC, peer_stock_id
    )::INT AS peer_rank
FROM pairs
QUALIFY peer_rank <= 5
