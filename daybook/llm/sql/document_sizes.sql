-- Each document's words, and those of its whole source.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size FROM sized
