"""DuckDB reference queries for the results that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
    count(*) OVER (PARTITION BY squeezed) AS group_size,
    row_number() OVER best = 1 AS kept, sha256(squeezed) AS text_sha256
FROM normalised
WINDOW best AS (PARTITION BY squeezed ORDER BY code_points DESC, doc_id NULLS LAST)
"""
