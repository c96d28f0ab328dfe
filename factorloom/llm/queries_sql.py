"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""


def _components_cte(table_name: str, key: str) -> str:
    """Build a recursive CTE `reach` pairing each ID with itself and smaller IDs via `links`."""
    return f"""reach(id, reached) AS (
        SELECT {key}, {key} FROM {table_name}
        UNION SELECT other, reached FROM reach JOIN links ON one = id WHERE reached < other)"""


EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE texts AS MATERIALIZED (
        SELECT doc_id,
            regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id,
            if(len(words) = 1, words,
                list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:])]))
                AS shingles,
            coalesce(len(shingles), 0) AS size
        FROM texts),
    entries AS MATERIALIZED (SELECT doc_id, size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    {_components_cte("documents", "doc_id")}
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
    FROM sets JOIN reach ON id = doc_id GROUP BY doc_id, size"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x != 0]) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b
        ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9),
    {_components_cte("embeddings", "vec_id")}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links,
        min(reached) AS component_id, id = component_id AS kept
    FROM reach GROUP BY id"""
