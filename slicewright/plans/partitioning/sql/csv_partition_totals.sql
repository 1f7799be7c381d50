WITH RECURSIVE {{data_lines}},
records AS (SELECT *, 1048576 - header_size AS max_bytes, NULL::BIGINT AS max_items FROM data_lines),
{{greedy_fill}}
SELECT file_id, count(DISTINCT part_id) AS n_partitions,
       coalesce(sum(size + if(pos = 0, header_size, 0)), 0)::BIGINT AS total_bytes,
       count(n) + count(DISTINCT part_id) AS total_lines
FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN packed USING (file_id)
GROUP BY file_id
