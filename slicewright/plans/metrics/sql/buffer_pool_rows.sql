WITH {{snapshots}},
pools AS (SELECT *, unnest(buffer_pools) AS pool, generate_subscripts(buffer_pools, 1) AS n FROM snapshots)
SELECT snapshot_id, (n - 1)::INT AS pool_no, node_id, epoch_ms, pool.name AS pool_name, pool.count AS n_buffers,
       if(pool.memory_used >= 0, pool.memory_used, NULL) AS used_bytes, pool.total_capacity AS capacity_bytes
FROM pools WHERE pool IS NOT NULL
