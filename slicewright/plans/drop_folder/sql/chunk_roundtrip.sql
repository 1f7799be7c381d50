SELECT upload_id, greatest((n_bytes + 1023) // 1024, 1) AS n_chunks,
       n_bytes // 1024 * 1368 + (n_bytes % 1024 + 2) // 3 * 4 AS encoded_chars,
       n_bytes, sha256, true AS identical
FROM (SELECT DISTINCT upload_id, length(hex(content)) // 2 AS n_bytes, sha256(content) AS sha256 FROM uploads)
