"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

_IS_FINITE_SQL = "list_count(embedding) = len(embedding) AND list_bool_and([isfinite(x) FOR x IN embedding])"

# Connected components of the symmetric edge table links(a, b), each labelled with its smallest id.
_COMPONENTS_SQL = """
reach(id, other) AS (
    SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON other = a
),
components AS (SELECT id, min(other) AS component FROM reach GROUP BY id)
"""

HIGHEST_INNER_PRODUCTS = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings WHERE {_IS_FINITE_SQL}
),
scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_IS_FINITE_SQL} AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT p.vec_id AS a, q.vec_id AS b FROM vectors p JOIN vectors q USING (label)
    WHERE p.vec_id <> q.vec_id AND list_cosine_similarity(p.v, q.v) >= 0.93
),
{_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(component, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(if(len(w) = 1, w, [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS shingle
    FROM words
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT p.doc_id AS a, q.doc_id AS b FROM sized p JOIN sized q USING (shingle)
    GROUP BY p.doc_id, q.doc_id, p.n, q.n HAVING 100 * count(*) >= 80 * (p.n + q.n - count(*))
),
{_COMPONENTS_SQL}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
    coalesce(component, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents d LEFT JOIN components ON id = doc_id
"""
