WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(query.weights, other.weights)]), 0) AS total
    FROM vectors AS query
    JOIN vectors AS other ON other.vec_id != query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY total DESC, vec_id))::INT AS rank,
    vec_id,
    total::BIGINT AS score
FROM scores
QUALIFY rank <= 5
