WITH {{snapshots}},
collectors AS (SELECT snapshot_id, memory_pools, unnest(gc) AS c, generate_subscripts(gc, 1) AS n FROM snapshots),
managed AS (
    SELECT snapshot_id, n, unnest(c.memory_pool_names) AS pool_name, generate_subscripts(c.memory_pool_names, 1) AS m
    FROM collectors
)
SELECT snapshot_id, (n - 1)::INT AS gc_no, coalesce(m - 1, -1)::INT AS name_no, c.name AS collector,
       c.collection_count, c.collection_time, pool_name,
       [pool.usage.used FOR pool IN memory_pools IF pool.name = pool_name][1] AS pool_used
FROM collectors LEFT JOIN managed USING (snapshot_id, n) WHERE c IS NOT NULL
