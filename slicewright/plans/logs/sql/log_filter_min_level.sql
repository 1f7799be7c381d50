WITH {{entries}}
SELECT entry_id, node_id, logged_at, level, level_rank, logger, message FROM entries WHERE level_rank >= 3
