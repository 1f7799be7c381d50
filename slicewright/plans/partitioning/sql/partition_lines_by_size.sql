WITH RECURSIVE {{data_lines}},
records AS (SELECT *, 10240 - header_size AS max_bytes, NULL::BIGINT AS max_items FROM data_lines),
{{greedy_fill}}
SELECT file_id, part_id, min(line_pos) AS first_pos, max(line_pos) AS last_pos, count(*) AS n_items,
       (header_size + sum(size))::BIGINT AS n_bytes,
       if(part_id = max(part_id) OVER (PARTITION BY file_id), 'end', 'size') AS closed_by
FROM packed GROUP BY file_id, part_id, header_size
