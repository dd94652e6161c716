WITH RECURSIVE sets AS MATERIALIZED (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[place:place + 3], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
        FROM ${folded_documents}
    )
),
postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings AS one
    JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
