WITH {{current_files}},
{{file_ancestors}},
children AS (
    SELECT DISTINCT folder, segments[depth + 1] AS name, depth + 1 < len(segments) AS is_dir,
           if(is_dir, 0, n_bytes) AS n_bytes
    FROM ancestors
)
SELECT *, row_number() OVER (PARTITION BY folder ORDER BY is_dir DESC, lower(name), name) - 1 AS pos
FROM children
