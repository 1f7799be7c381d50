WITH {{current_files}},
chunks AS (
    SELECT path, content, n_bytes, unnest(range(greatest((n_bytes + 10485759) // 10485760, 1))) AS chunk_no
    FROM files
)
SELECT path, chunk_no, n_bytes AS file_size, least(n_bytes - chunk_no * 10485760, 10485760) AS n_read,
       chunk_no * 10485760 + n_read AS next_offset, next_offset = n_bytes AS done,
       sha256(to_base64(content[chunk_no * 10485760 + 1:next_offset])) AS encoded_sha256
FROM chunks
