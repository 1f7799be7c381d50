WITH {{calls}},
opened AS (SELECT *, min(call_no) FILTER (step = 'start') OVER (PARTITION BY session_id) AS start_no FROM calls),
closed AS (
    SELECT *, min(call_no) FILTER (step = 'end' AND call_no > start_no) OVER (PARTITION BY session_id) AS end_no
    FROM opened
),
classified AS (
    SELECT *, if(call_no > start_no AND (end_no IS NULL OR call_no < end_no), bytes, NULL) AS accepted FROM closed
)
SELECT session_id,
       CASE WHEN start_no IS NULL THEN 'unknown' WHEN end_no IS NULL THEN 'open' ELSE 'complete' END AS status,
       max(path) FILTER (call_no = start_no) AS path, count(accepted) AS n_chunks,
       count(*) FILTER (step = 'chunk' AND accepted IS NULL) AS n_refused,
       coalesce(sum(length(accepted) // 2), 0)::BIGINT AS n_bytes,
       if(end_no IS NULL, NULL, sha256(unhex(coalesce(string_agg(accepted, '' ORDER BY call_no), '')))) AS sha256
FROM classified GROUP BY session_id, start_no, end_no
