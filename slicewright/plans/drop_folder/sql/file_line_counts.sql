WITH {{current_files}}
SELECT path, n_bytes, n_lines FROM files
