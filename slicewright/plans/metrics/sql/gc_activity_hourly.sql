WITH {{snapshots}},
steps AS (
    SELECT node_id, c.name AS collector, hour_ms, epoch_ms - lag(epoch_ms) OVER run AS covered,
           c.collection_count - lag(c.collection_count) OVER run AS collections,
           c.collection_time - lag(c.collection_time) OVER run AS paused
    FROM (SELECT *, unnest(gc) AS c, generate_subscripts(gc, 1) AS n FROM snapshots)
    WHERE start_ms IS NOT NULL AND c.name IS NOT NULL AND c.collection_count >= 0 AND c.collection_time >= 0
    WINDOW run AS (PARTITION BY node_id, start_ms, c.name ORDER BY epoch_ms, snapshot_id, n)
)
SELECT node_id, collector, hour_ms, sum(collections)::BIGINT AS n_collections, sum(paused)::BIGINT AS gc_ms,
       sum(covered)::BIGINT AS covered_ms, gc_ms / nullif(covered_ms, 0) AS gc_share
FROM steps WHERE collections >= 0 AND paused >= 0 GROUP BY node_id, collector, hour_ms
