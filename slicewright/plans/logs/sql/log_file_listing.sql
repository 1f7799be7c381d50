SELECT node_id, file_name, row_number() OVER (PARTITION BY node_id ORDER BY file_name) - 1 AS pos,
       sum(strlen(line || chr(10)))::BIGINT AS n_bytes,
       floor(epoch_us(max(modified_at)) / 1000)::BIGINT AS last_modified_ms
FROM log_lines GROUP BY node_id, file_name
