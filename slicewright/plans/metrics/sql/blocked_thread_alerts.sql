WITH {{snapshots}}
SELECT snapshot_id, node_id, epoch_ms, blocked, threads.thread_count::BIGINT AS thread_count, 'WARN' AS level
FROM snapshots WHERE blocked > 5
