WITH RECURSIVE requests AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY stock_id, price_date ORDER BY corrected_at, correction_id
        ) AS turn
    FROM (SELECT DISTINCT * FROM price_corrections)
),
states AS (
    SELECT
        price_id,
        stock_id,
        price_date,
        {o: open_price, h: high_price, l: low_price, c: close_price, v: volume} AS bar,
        0::BIGINT AS accepted,
        0::BIGINT AS turn,
        updated_at
    FROM daily_prices
    UNION ALL
    SELECT
        price_id, stock_id, price_date, if(breaks, bar, tried), accepted + if(breaks, 0, 1), turn,
        updated_at
    FROM (
        SELECT
            states.* REPLACE (requests.turn AS turn),
            {
                o: coalesce(open_price, bar.o),
                h: coalesce(high_price, bar.h),
                l: coalesce(low_price, bar.l),
                c: coalesce(close_price, bar.c),
                v: coalesce(volume, bar.v)
            } AS tried,
            [tried['o'], tried['h'], tried['l'], tried['c']] AS four,
            list_min(four) <= 0 OR tried['v'] < 0
                OR tried['h'] < list_max(four) OR tried['l'] > list_min(four) AS breaks
        FROM states
        JOIN requests USING (stock_id, price_date)
        WHERE requests.turn = states.turn + 1
    )
)
SELECT
    price_id,
    stock_id,
    price_date,
    bar.o AS open_price,
    bar.h AS high_price,
    bar.l AS low_price,
    bar.c AS close_price,
    bar.v AS volume,
    accepted AS corrections_applied,
    if(accepted > 0, TIMESTAMP '2025-07-15', updated_at) AS updated_at
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY price_id)
