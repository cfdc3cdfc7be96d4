"""Brute-force DuckDB reference queries that compute expected job results for the tests."""

EXACT_TOP_NEIGHBOURS = """
WITH quantised AS (
    SELECT row_number() OVER () AS place, vec_id,
           list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.place, q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.place <> c.place
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY place ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""
