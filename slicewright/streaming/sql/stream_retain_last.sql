WITH {{entries}}
SELECT node_id, row_number() OVER (PARTITION BY node_id ORDER BY age DESC) - 1 AS pos, entry_id, epoch_ms,
       level, message
FROM entries WHERE age <= 5000
