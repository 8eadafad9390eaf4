-- The components of documents linked by four-word shingles at a similarity of 0.8, from all pairs that share one.
WITH RECURSIVE shingled AS (
    SELECT doc_id, list_distinct([
        translate(array_to_string(words[i : i + 3], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM (${document_words})
), held AS (
    SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, one.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
), components AS (
    SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM shingled LEFT JOIN components USING (doc_id)
