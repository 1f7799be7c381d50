WITH errors AS (
    SELECT *, coalesce(epoch_ms - lag(epoch_ms) OVER in_time > 60000, true) AS opens, row_number() OVER in_time AS n
    FROM (SELECT DISTINCT * FROM log_entries WHERE level IN ('ERROR', 'FATAL'))
    WINDOW in_time AS (PARTITION BY node_id ORDER BY epoch_ms, entry_id)
)
SELECT node_id, min(epoch_ms) AS start_ms, max(epoch_ms) AS end_ms, count(*) AS n_errors,
       count(DISTINCT logger) AS n_loggers, first(message ORDER BY n) AS first_message
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY node_id ORDER BY n) AS stretch FROM errors)
GROUP BY node_id, stretch HAVING count(*) >= 5
