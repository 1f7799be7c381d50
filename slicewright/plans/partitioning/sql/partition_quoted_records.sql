WITH RECURSIVE closing AS (
    SELECT *, sum(strlen(line) - strlen(replace(line, '"', '')))
                  OVER (PARTITION BY file_id ORDER BY line_pos) % 2 = 0 AS ends_record
    FROM csv_lines
),
numbered AS (
    SELECT *, sum(ends_record::INT) OVER (PARTITION BY file_id ORDER BY line_pos) - ends_record::INT AS record_no
    FROM closing
),
merged AS (
    SELECT file_id AS input, (record_no - 1)::BIGINT AS n, min(line_pos) AS line_pos,
           count(*) AS n_lines, sum(strlen(line) + 1)::BIGINT AS size
    FROM numbered GROUP BY file_id, record_no
),
records AS (
    SELECT d.*, h.size AS header_size, 10240 - h.size AS max_bytes, NULL::BIGINT AS max_items
    FROM merged d JOIN merged h ON h.input = d.input AND h.n = -1 AND d.n >= 0
),
{{greedy_fill}}
SELECT input AS file_id, part_id, min(line_pos) AS first_pos, count(*) AS n_records,
       sum(n_lines)::BIGINT AS n_lines, (header_size + sum(size))::BIGINT AS n_bytes
FROM packed GROUP BY input, part_id, header_size
