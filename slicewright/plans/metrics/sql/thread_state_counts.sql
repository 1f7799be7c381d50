SELECT node_id, epoch_ms, thread_state, count(*) AS n_threads,
       (sum(count(*)) OVER (PARTITION BY node_id, epoch_ms))::BIGINT AS thread_count
FROM thread_samples GROUP BY node_id, epoch_ms, thread_state QUALIFY thread_state IS NOT NULL
