WITH {{snapshots}},
runs AS (
    SELECT node_id, start_ms, count(*) AS n_snapshots, min(epoch_ms) AS first_ms, max(epoch_ms) AS last_ms,
           count(*) FILTER (pause > 90000) AS n_gaps
    FROM (
        SELECT *, epoch_ms - lag(epoch_ms) OVER (PARTITION BY node_id, start_ms ORDER BY epoch_ms) AS pause
        FROM snapshots WHERE start_ms IS NOT NULL
    )
    GROUP BY node_id, start_ms
)
SELECT node_id, start_ms, row_number() OVER node - 1 AS run_no, n_snapshots, first_ms, last_ms, n_gaps,
       start_ms - lag(last_ms) OVER node AS silent_ms
FROM runs WINDOW node AS (PARTITION BY node_id ORDER BY start_ms)
