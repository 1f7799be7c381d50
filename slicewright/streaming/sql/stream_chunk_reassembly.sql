WITH {{calls}},
bounded AS (
    SELECT *, min(call_no) FILTER (step = 'end' AND call_no > 0) OVER (PARTITION BY session_id) AS end_no
    FROM calls
)
SELECT session_id, max(path) FILTER (call_no = 0) AS path, count(bytes) AS n_chunks,
       count(*) FILTER (step = 'chunk' AND bytes IS NULL) AS n_refused,
       coalesce(sum(length(bytes) // 2), 0)::BIGINT AS n_bytes,
       sha256(unhex(coalesce(string_agg(bytes, '' ORDER BY call_no), ''))) AS sha256
FROM bounded WHERE call_no BETWEEN 0 AND end_no
GROUP BY session_id, end_no HAVING count(*) = end_no + 1 AND bool_or(call_no = 0 AND step = 'start')
