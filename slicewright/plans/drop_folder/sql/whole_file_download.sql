WITH {{current_files}}
SELECT r.path,
       CASE WHEN f.path IS NOT NULL THEN 'OK'
            WHEN EXISTS (SELECT 1 FROM uploads u WHERE starts_with(u.path, r.path || '/')) THEN 'IS_DIRECTORY'
            ELSE 'NOT_FOUND' END AS status,
       string_split(f.path, '/')[-1] AS name, n_bytes, to_base64(content) AS content
FROM (SELECT DISTINCT path FROM partition_requests WHERE path IS NOT NULL) r
LEFT JOIN files f ON f.path = r.path
