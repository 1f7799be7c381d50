WITH {{snapshots}},
pools AS (SELECT *, unnest(memory_pools) AS pool, generate_subscripts(memory_pools, 1) AS n FROM snapshots)
SELECT snapshot_id, (n - 1)::INT AS pool_no, node_id, epoch_ms, pool.name AS pool_name, pool.type AS pool_type,
       pool.usage.used AS used_bytes, pool.usage.committed AS committed_bytes,
       if(pool.usage.max >= 0, pool.usage.max, NULL) AS max_bytes, pool.peak_usage.used AS peak_bytes,
       pool.collection_usage.used AS after_gc_bytes, used_bytes / nullif(max_bytes, 0) AS used_share
FROM pools WHERE pool IS NOT NULL
