WITH {{snapshots}},
ordered AS (
    SELECT *, row_number() OVER node AS n, lead(epoch_ms) OVER node AS next_ms,
           count(*) FILTER (blocked <= 5) OVER node AS n_calm
    FROM snapshots WINDOW node AS (PARTITION BY node_id ORDER BY epoch_ms, snapshot_id)
),
episodes AS (
    SELECT arg_min(snapshot_id, n) AS first_snapshot_id, node_id, min(epoch_ms) AS start_ms,
           max(epoch_ms) AS end_ms, last(next_ms ORDER BY n) AS cleared_ms, count(*) AS n_snapshots,
           max(blocked) AS max_blocked
    FROM ordered WHERE blocked > 5 GROUP BY node_id, n_calm
)
SELECT *, (
    SELECT count(DISTINCT entry_id) FROM log_entries e
    WHERE e.node_id = episodes.node_id AND level IN ('ERROR', 'FATAL')
      AND e.epoch_ms BETWEEN start_ms AND coalesce(cleared_ms, end_ms)
) AS n_errors
FROM episodes
