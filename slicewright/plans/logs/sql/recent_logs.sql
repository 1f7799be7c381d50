WITH {{entries}},
kept AS (
    SELECT * FROM entries
    WHERE age <= 5000 AND level_rank >= 3 AND list_bool_or([contains(field, 'error') FOR field IN searched])
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY age) <= 100
)
SELECT node_id, row_number() OVER (PARTITION BY node_id ORDER BY age DESC) - 1 AS pos, entry_id,
       logged_at, epoch_ms, level, logger, message, thread, exception
FROM kept
