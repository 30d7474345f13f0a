"""What some queries return, in DuckDB's SQL and by brute force. The tests compare the two."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 20
"""

REPEATED_PASSAGES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
        FROM words
    ), judged AS (
        SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
    ), marked AS (
        SELECT doc_id, word, place,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    compared AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS largest FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', largest, NULL) AS refers_to
    FROM compared
"""
