WITH {{snapshots}},
usable AS (
    SELECT snapshot_id, node_id, unnest(['cpu', 'heap', 'threads']) AS feature,
           unnest([if(cpu.process_cpu_load BETWEEN 0 AND 1, cpu.process_cpu_load, NULL),
                   if(s.memory.heap.used >= 0, s.memory.heap.used, NULL),
                   if(threads.thread_count >= 0, threads.thread_count, NULL)]) AS x
    FROM snapshots s
),
distances AS (
    SELECT *, if(min(x) OVER f < max(x) OVER f, abs(x - avg(x) OVER f) / stddev_pop(x) OVER f, NULL) AS z
    FROM usable WINDOW f AS (PARTITION BY node_id, feature)
)
SELECT snapshot_id, node_id, max(z) AS score, coalesce(round(max(z), 6) > 3, false) AS unusual
FROM distances GROUP BY snapshot_id, node_id
