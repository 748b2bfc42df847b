"""DuckDB reference queries for some of the jobs in :mod:`statframe.llm.jobs`."""

DOCUMENT_DUPLICATES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents)
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
        sha256(text) AS text_sha256
    FROM normalised WINDOW copies AS (PARTITION BY text)"""

PAGE_ARCHIVE_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    ranked AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
            payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit,
            first_value(page_id) OVER copies AS first_id
        FROM payloads WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST))
    SELECT page_id, payload_bytes, payload_digest,
        if(is_revisit, 'revisit', 'response') AS record_type,
        if(is_revisit, first_id, NULL) AS refers_to,
        if(is_revisit, 1, greatest((payload_bytes + 65535) // 65536, 1)) AS chunks
    FROM ranked"""
