SELECT row_number() OVER (ORDER BY epoch_ms, entry_id) - 1 AS pos, entry_id, node_id, epoch_ms, level, message
FROM (SELECT DISTINCT * FROM log_entries ORDER BY epoch_ms DESC, entry_id DESC LIMIT 5000)
