SELECT DISTINCT upload_id, filename, path, size, username, event, length(hex(content)) // 2 AS n_bytes,
       sha256(content) AS sha256
FROM uploads
