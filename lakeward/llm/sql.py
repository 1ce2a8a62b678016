"""DuckDB queries for the results that can be expressed in plain SQL."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

LICENSE_NAME_POSITIONS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(list_zip(words, words[2:], words[3:]), lambda next, place: {
            'start': place - 1,
            'label': CASE
                WHEN next[1] IN ('mit', 'apache') AND next[2] = 'license' THEN next[1]
                WHEN next[1] = 'general' AND next[2] = 'public' AND next[3] = 'license' THEN 'gpl'
            END}),
        lambda each: each.label IS NOT NULL) AS places
    FROM texts
)
SELECT doc_id, n_words, len(places) AS n_base,
       places[1].start AS first_word, places[-1].start AS last_word,
       array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ',') AS base_labels
FROM found
"""
