ancestors AS (
    SELECT *, coalesce(array_to_string(segments[:depth], '/'), '') AS folder
    FROM (SELECT n_bytes, n_lines, string_split(path, '/') AS segments FROM files),
         unnest(range(len(segments))) AS t(depth)
)
