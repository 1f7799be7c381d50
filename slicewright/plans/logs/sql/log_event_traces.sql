WITH {{head_lines}}
SELECT event, count(*) AS n_entries, count(DISTINCT node_id) AS n_nodes, min(epoch_ms) AS first_ms,
       max(epoch_ms) - min(epoch_ms) AS duration_ms,
       max(coalesce(list_position(['DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], level), 0)) AS worst_rank,
       first(processor ORDER BY epoch_ms, node_id, file_name, line_pos) FILTER (level IN ('ERROR', 'FATAL'))
           AS failed_processor
FROM parsed_lines WHERE epoch_ms IS NOT NULL AND event <> '' GROUP BY event
