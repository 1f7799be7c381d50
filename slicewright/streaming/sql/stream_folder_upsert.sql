WITH {{current_files}}
SELECT path, upload_id, username, floor(epoch_us(uploaded_at) / 1000)::BIGINT AS uploaded_ms,
       n_bytes, n_lines, n_versions
FROM files JOIN (SELECT path, count(DISTINCT upload_id) AS n_versions FROM uploads GROUP BY path) USING (path)
