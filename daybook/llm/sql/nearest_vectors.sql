WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), weights AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM usable
), scores AS (
    SELECT query.vec_id AS query_id, found.vec_id, sum(query.weight * found.weight)::BIGINT AS score
    FROM weights AS query JOIN weights AS found USING (term)
    WHERE query.vec_id % 50 = 0 AND found.vec_id <> query.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
