WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS own, b.vec_id AS other
    FROM vectors AS a JOIN vectors AS b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.components, b.components) >= 0.95
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON own = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE own = vec_id) AS n_links, min(reached) AS component_id,
       vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
