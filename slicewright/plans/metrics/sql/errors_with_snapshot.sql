WITH {{snapshots}}
SELECT entry_id, e.node_id, e.epoch_ms, snapshot_id, e.epoch_ms - s.epoch_ms AS age_ms,
       s.memory.heap.used AS heap_used,
       if(cpu.process_cpu_load >= 0, cpu.process_cpu_load, NULL) AS process_cpu_load, blocked
FROM (SELECT DISTINCT * FROM log_entries WHERE level IN ('ERROR', 'FATAL')) e
LEFT JOIN snapshots s ON s.node_id = e.node_id AND s.epoch_ms BETWEEN e.epoch_ms - 120000 AND e.epoch_ms
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY s.epoch_ms DESC, snapshot_id DESC) = 1
