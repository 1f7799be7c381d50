WITH {{current_files}},
{{file_ancestors}}
SELECT folder, depth::INT AS depth, count(*) FILTER (depth + 1 = len(segments)) AS n_direct_files,
       count(*) AS n_files, sum(n_bytes)::BIGINT AS n_bytes, sum(n_lines)::BIGINT AS n_lines
FROM ancestors GROUP BY folder, depth
