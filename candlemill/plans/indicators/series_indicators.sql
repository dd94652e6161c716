-- All nineteen indicators over a relation "series" of stock_id, price_date, price_id, close_price.
-- Sums are folds, because a windowed sum adds in an order of its own and would move rounding ties.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        stock_id,
        price_date,
        close_price,
        close_price::DOUBLE AS c,
        c - lag(c) OVER history AS move,
        row_number() OVER history AS t
    FROM series
    WINDOW history AS (PARTITION BY stock_id ORDER BY price_date, price_id)
),
smoothed AS (
    SELECT stock_id, t, c AS e12, c AS e26, 0e0 AS gain, 0e0 AS loss, 0e0 AS line, 0e0 AS signal
    FROM numbered
    WHERE t = 1
    UNION ALL
    SELECT
        n.stock_id,
        n.t,
        CASE
            WHEN n.t < 12 THEN s.e12 + c
            WHEN n.t = 12 THEN (s.e12 + c) / 12
            ELSE (c - s.e12) * (2e0 / 13) + s.e12
        END AS fast,
        CASE
            WHEN n.t < 26 THEN s.e26 + c
            WHEN n.t = 26 THEN (s.e26 + c) / 26
            ELSE (c - s.e26) * (2e0 / 27) + s.e26
        END AS slow,
        (s.gain * if(n.t > 15, 13, 1) + greatest(move, 0)) / if(n.t >= 15, 14, 1),
        (s.loss * if(n.t > 15, 13, 1) + greatest(-move, 0)) / if(n.t >= 15, 14, 1),
        floor((floor(fast * 1e4 + 0.5) / 1e4 - floor(slow * 1e4 + 0.5) / 1e4) * 1e4 + 0.5) / 1e4
            AS m,
        CASE
            WHEN n.t < 26 THEN 0e0
            WHEN n.t < 34 THEN s.signal + m
            WHEN n.t = 34 THEN (s.signal + m) / 9
            ELSE (m - s.signal) * 2e-1 + s.signal
        END
    FROM smoothed AS s
    JOIN numbered AS n ON n.stock_id = s.stock_id AND n.t = s.t + 1
),
windowed AS (
    SELECT
        * EXCLUDE (closes),
        list_transform(
            [10, 20, 50, 200],
            lambda n: CASE WHEN t >= n THEN list_reduce(closes[-n:], lambda a, b: a + b) / n END
        ) AS means,
        closes[-20:] AS last_20
    FROM (
        SELECT *, list(c) OVER (PARTITION BY stock_id ORDER BY t ROWS 199 PRECEDING) AS closes
        FROM numbered
    )
),
banded AS (
    SELECT
        *,
        means[2] AS mu,
        sqrt(
            list_reduce(
                list_transform(last_20, lambda x: (x - means[2]) * (x - means[2])),
                lambda a, b: a + b
            ) / 20
        ) AS sd
    FROM windowed
)
SELECT
    stock_id,
    price_date,
    t,
    close_price,
    floor(means[1] * 1e4 + 0.5) / 1e4 AS sma_10,
    floor(means[2] * 1e4 + 0.5) / 1e4 AS sma_20,
    floor(means[3] * 1e4 + 0.5) / 1e4 AS sma_50,
    floor(means[4] * 1e4 + 0.5) / 1e4 AS sma_200,
    ['BEARISH', 'NEUTRAL', 'BULLISH'][sign(sma_10 - sma_50) + 2] AS trend_signal,
    ['DEATH_CROSS', NULL, 'GOLDEN_CROSS'][sign(sma_50 - sma_200) + 2] AS cross_signal,
    CASE WHEN t >= 12 THEN floor(e12 * 1e4 + 0.5) / 1e4 END AS ema_12,
    CASE WHEN t >= 26 THEN floor(e26 * 1e4 + 0.5) / 1e4 END AS ema_26,
    CASE WHEN t >= 26 THEN line END AS macd_line,
    CASE WHEN t >= 34 THEN floor(signal * 1e4 + 0.5) / 1e4 END AS macd_signal,
    floor((macd_line - macd_signal) * 1e4 + 0.5) / 1e4 AS macd_histogram,
    ['BEARISH', NULL, 'BULLISH'][sign(macd_line - macd_signal) + 2] AS macd_signal_interpretation,
    CASE
        WHEN t < 15 THEN NULL
        WHEN loss = 0 THEN 100
        ELSE floor((100 - 100 / (1 + gain / loss)) * 100 + 0.5) / 100
    END AS rsi,
    ['OVERSOLD', 'NEUTRAL', 'OVERBOUGHT'][1 + (rsi > 30)::INT + (rsi >= 70)::INT] AS rsi_signal,
    sma_20 AS bb_middle,
    floor((mu + 2 * sd) * 1e4 + 0.5) / 1e4 AS bb_upper,
    floor((mu - 2 * sd) * 1e4 + 0.5) / 1e4 AS bb_lower,
    floor(((mu + 2 * sd) - (mu - 2 * sd)) * 1e4 + 0.5) / 1e4 AS bb_width,
    CASE
        WHEN c >= bb_upper THEN 'ABOVE_UPPER'
        WHEN c <= bb_lower THEN 'BELOW_LOWER'
        WHEN t >= 20 THEN 'WITHIN_BANDS'
    END AS bb_position
FROM banded
JOIN smoothed USING (stock_id, t)
