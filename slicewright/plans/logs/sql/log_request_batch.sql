WITH {{entries}},
asked AS (
    SELECT node_id, entry_id, age, searched, unnest([
        {request_no: 1, lines: 100, min_rank: 0, pattern: ''},
        {request_no: 2, lines: 20, min_rank: 4, pattern: ''},
        {request_no: 3, lines: 0, min_rank: 2, pattern: 'timeout'},
        {request_no: 4, lines: -1, min_rank: 0, pattern: 'shelf ['},
        {request_no: 5, lines: 50, min_rank: 0, pattern: 'タイムアウト'},
        {request_no: 6, lines: 10, min_rank: 5, pattern: '% full'}
    ], recursive := true), level_rank
    FROM entries WHERE age <= 5000
),
classified AS (
    SELECT *, level_rank >= min_rank AND list_bool_or([contains(field, pattern) FOR field IN searched]) AS passes
    FROM asked
),
answered AS (
    SELECT *, passes AND (lines <= 0 OR row_number() OVER newest_first <= lines) AS returned
    FROM classified WINDOW newest_first AS (PARTITION BY request_no, node_id, passes ORDER BY age)
)
SELECT request_no, node_id, count(*) AS buffer_size, count(*) FILTER (passes) AS n_matched,
       count(*) FILTER (returned) AS n_returned,
       arg_max(entry_id, age) FILTER (returned) AS first_entry_id,
       arg_min(entry_id, age) FILTER (returned) AS last_entry_id
FROM answered GROUP BY request_no, node_id
