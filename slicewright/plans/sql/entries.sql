entries AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY epoch_ms DESC, entry_id DESC) AS age,
           coalesce(list_position(['DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], level), 0) AS level_rank,
           strftime(epoch_ms(epoch_ms), '%Y-%m-%d %H:%M:%S.%g') AS logged_at,
           [lower(coalesce(field, '')) FOR field IN [message, logger, exception]] AS searched
    FROM (SELECT DISTINCT * FROM log_entries)
)
