WITH RECURSIVE records AS (
    SELECT file_id AS input, line_pos, row_number() OVER (PARTITION BY file_id ORDER BY line_pos) - 1 AS n,
           strlen(line) + 1 AS size, 1024 AS max_bytes, NULL::BIGINT AS max_items
    FROM csv_lines
),
{{greedy_fill}}
SELECT input AS file_id, line_pos, part_id, pos,
       (sum(size) OVER (PARTITION BY input, part_id ORDER BY n) - size)::BIGINT AS byte_offset
FROM packed
