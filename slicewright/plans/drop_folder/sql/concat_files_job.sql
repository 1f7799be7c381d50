WITH {{current_files}},
listed AS (
    SELECT request_id, unnest(source_paths) AS path, generate_subscripts(source_paths, 1) AS n
    FROM concat_requests
),
joined AS (
    SELECT request_id, target_path, count(n) = count(content) AS ok, count(n) AS n_files,
           unhex(coalesce(string_agg(hex(content), '' ORDER BY n), '')) AS result
    FROM concat_requests LEFT JOIN listed USING (request_id) LEFT JOIN files USING (path)
    GROUP BY request_id, target_path
)
SELECT request_id, coalesce(target_path, '/tmp/result.csv') AS target_path,
       if(ok, 'OK', 'INVALID_PARAMETER') AS status, if(ok, n_files, NULL) AS n_files,
       if(ok, octet_length(result), NULL) AS n_bytes, if(ok, sha256(result), NULL) AS sha256
FROM joined
