WITH vectors AS MATERIALIZED (
    SELECT vec_id, [TRY_CAST(floor(1024 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_count(vector) = len(vector)
)
SELECT
    query.vec_id AS query_id,
    item.vec_id,
    list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, item.vector)])::BIGINT AS score,
    row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, item.vec_id)::INT AS rank
FROM vectors AS query
JOIN vectors AS item ON item.vec_id <> query.vec_id
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
