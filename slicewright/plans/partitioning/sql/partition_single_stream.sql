WITH RECURSIVE records AS (
    SELECT 0 AS input, file_id, line_pos, row_number() OVER (ORDER BY file_id, line_pos) - 1 AS n,
           strlen(line) + 1 AS size, 10240 AS max_bytes, NULL::BIGINT AS max_items
    FROM csv_lines
),
{{greedy_fill}}
SELECT part_id, arg_min(file_id, n) AS first_file_id, arg_min(line_pos, n) AS first_pos,
       count(*) AS n_lines, sum(size)::BIGINT AS n_bytes
FROM packed GROUP BY part_id
