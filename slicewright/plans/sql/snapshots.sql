snapshots AS (
    SELECT DISTINCT ON (snapshot_id) *, coalesce(threads.states['BLOCKED'], 0)::BIGINT AS blocked,
           floor(epoch_ms / 3600000)::BIGINT * 3600000 AS hour_ms, runtime.start_time AS start_ms
    FROM metric_snapshots
)
