WITH RECURSIVE {{data_lines}},
trials AS (
    SELECT file_id, unnest([1024, 10240, 1048576, 52428800])::BIGINT AS limit_bytes
    FROM (SELECT DISTINCT file_id FROM csv_lines)
),
records AS (
    SELECT dense_rank() OVER (ORDER BY file_id, limit_bytes) AS input, file_id, limit_bytes, n, size,
           header_size, limit_bytes - header_size AS max_bytes, NULL::BIGINT AS max_items
    FROM data_lines JOIN trials USING (file_id)
),
{{greedy_fill}},
partitions AS (
    SELECT file_id, limit_bytes, header_size + sum(size) AS n_bytes
    FROM packed GROUP BY file_id, limit_bytes, part_id, header_size
)
SELECT file_id, limit_bytes, count(n_bytes) AS n_partitions,
       coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes, coalesce(max(n_bytes), 0)::BIGINT AS max_bytes,
       count(*) FILTER (n_bytes > limit_bytes) AS n_oversize
FROM trials LEFT JOIN partitions USING (file_id, limit_bytes)
GROUP BY file_id, limit_bytes
