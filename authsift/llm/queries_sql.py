"""Brute-force reference implementations of the embedding and quality queries in DuckDB SQL."""

_FINITE = "len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"

_ASSIGN_CLUSTERS = """
members{0} AS MATERIALIZED (
    SELECT vec_id, vector, cluster, centroid,
        list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM vectors, centroids{0} QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS = """
centroids{1} AS MATERIALIZED (
    WITH components AS (
        SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS component
        FROM members{0}, range(1, 65) AS dimensions(i) GROUP BY cluster, i
    ), means AS (SELECT cluster, list(component ORDER BY i) AS mean FROM components GROUP BY cluster)
    SELECT cluster, coalesce(mean, centroid) AS centroid FROM centroids{0} LEFT JOIN means USING (cluster)
)"""

_KMEANS_ITERATIONS = ",".join(
    step.format(iteration, iteration + 1)
    for iteration in range(3)
    for step in (_ASSIGN_CLUSTERS, _UPDATE_CENTROIDS)
)

EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND {_FINITE}
), centroids0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INT AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 16
), {_KMEANS_ITERATIONS}, {_ASSIGN_CLUSTERS.format(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members3
"""

# The exact-valued columns of ``whitened_embeddings``, one row per vector. SQL has no eigendecomposition for the rest.
EMBEDDING_DEVIATIONS = f"""
WITH vectors AS MATERIALIZED (SELECT row_number() OVER () AS row_no, vec_id, embedding FROM embeddings WHERE {_FINITE}),
entries AS (
    SELECT row_no, vec_id, generate_subscripts(embedding, 1) AS dimension,
        floor(64 * unnest(embedding)::DOUBLE)::BIGINT + 1000000 AS x
    FROM vectors
), centred AS (
    SELECT row_no, vec_id, count(*) OVER along AS n, n * x - sum(x) OVER along AS excess
    FROM entries WINDOW along AS (PARTITION BY dimension)
)
SELECT vec_id, n, sum(excess * excess)::BIGINT AS deviation FROM centred GROUP BY row_no, vec_id, n
"""

# The columns of ``quality_verdicts`` that do not depend on the label model.
BASE_QUALITY_COUNTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
), repeats AS (SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1),
covered AS (SELECT row_no, count(DISTINCT place + step) AS n FROM repeats, range(5) AS steps(step) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""
