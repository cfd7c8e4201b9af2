"""DuckDB reference queries for the corpus jobs that have an exact result."""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex
    FROM pages
), ranked AS (
    SELECT *,
           [('0x' || substr(hex, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5) & 31 FOR i IN range(32)] AS digits,
           row_number() OVER (PARTITION BY hex ORDER BY page_id DESC NULLS LAST) AS place,
           max(page_id) OVER (PARTITION BY hex) AS response_id
    FROM hashed
)
SELECT page_id,
       payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + digit] FOR digit IN digits], '') AS payload_digest,
       IF(place = 1, 'response', 'revisit') AS record_type,
       IF(place = 1, NULL, response_id) AS refers_to
FROM ranked
"""
