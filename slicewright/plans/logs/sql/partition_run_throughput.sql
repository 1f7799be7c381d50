WITH {{completed_runs}}
SELECT node_id, file_format, count(*) AS n_runs, sum(p)::BIGINT AS n_partitions, sum(b)::BIGINT AS total_bytes,
       sum(n)::BIGINT AS total_records, sum(t)::BIGINT AS elapsed_ms,
       (total_bytes / 1048576) / (nullif(elapsed_ms, 0) / 1000) AS mib_per_second
FROM runs GROUP BY node_id, file_format
