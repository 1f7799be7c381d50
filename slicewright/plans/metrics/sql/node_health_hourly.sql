WITH {{snapshots}},
measured AS (
    SELECT node_id, hour_ms, count(*) AS n_snapshots, count(*) FILTER (blocked > 5) AS n_alerts,
           avg(cpu.process_cpu_load) FILTER (cpu.process_cpu_load BETWEEN 0 AND 1) AS mean_cpu_load,
           max(s.memory.heap.used / s.memory.heap.max) FILTER (s.memory.heap.max > 0) AS max_heap_share,
           max(list_sum([p.memory_used FOR p IN buffer_pools IF p.memory_used >= 0]))::BIGINT AS max_buffer_bytes
    FROM snapshots s GROUP BY node_id, hour_ms
),
logged AS (
    SELECT node_id, floor(epoch_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS n_entries,
           count(*) FILTER (level IN ('ERROR', 'FATAL')) AS n_errors
    FROM (SELECT DISTINCT * FROM log_entries) GROUP BY ALL
)
SELECT node_id, hour_ms, coalesce(n_snapshots, 0) AS n_snapshots, mean_cpu_load, max_heap_share,
       max_buffer_bytes, coalesce(n_alerts, 0) AS n_alerts, coalesce(n_entries, 0) AS n_entries,
       coalesce(n_errors, 0) AS n_errors
FROM measured FULL JOIN logged USING (node_id, hour_ms)
