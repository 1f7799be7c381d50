WITH {{snapshots}},
points AS (
    SELECT node_id, start_ms, memory.heap.used AS used,
           (epoch_ms - max(epoch_ms) OVER (PARTITION BY node_id, start_ms)) / 3600000 AS hours
    FROM snapshots WHERE start_ms IS NOT NULL AND memory.heap.used >= 0
)
SELECT node_id, start_ms, count(*) AS n_snapshots, regr_slope(used, hours) AS bytes_per_hour,
       regr_intercept(used, hours) AS fitted_last, fitted_last + 24 * bytes_per_hour AS fitted_next_day
FROM points GROUP BY node_id, start_ms HAVING count(DISTINCT hours) >= 10
