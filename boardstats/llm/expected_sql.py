"""DuckDB statements that state some results of the corpus jobs independently, for the tests."""

EXACT_DUPLICATES = r"""
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS t, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS n
  FROM documents
)
SELECT doc_id, first(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY n) AS group_size,
       doc_id = first(doc_id) OVER w AS kept, sha256(n) AS text_sha256
FROM d WINDOW w AS (PARTITION BY n ORDER BY length(t) DESC, doc_id)
"""
