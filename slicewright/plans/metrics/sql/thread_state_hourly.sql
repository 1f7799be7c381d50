WITH {{snapshots}},
used AS (
    SELECT node_id, hour_ms, map_entries(threads.states) AS states,
           count(*) OVER (PARTITION BY node_id, hour_ms) AS n_snapshots
    FROM snapshots WHERE threads.states IS NOT NULL
)
SELECT node_id, hour_ms, state.key AS thread_state, n_snapshots,
       sum(state.value)::DOUBLE / n_snapshots AS mean_threads, max(state.value)::BIGINT AS max_threads
FROM (SELECT *, unnest(states) AS state FROM used) WHERE state.value IS NOT NULL
GROUP BY node_id, hour_ms, thread_state, n_snapshots
