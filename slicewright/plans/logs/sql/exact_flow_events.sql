WITH {{head_lines}}
SELECT epoch_ms - (epoch_ms % 3600000 + 3600000) % 3600000 AS hour_ms, count(*) AS n_entries,
       count(DISTINCT event) AS n_events,
       count(DISTINCT event) FILTER (level IN ('ERROR', 'FATAL')) AS n_failed_events
FROM parsed_lines WHERE epoch_ms IS NOT NULL AND event <> '' GROUP BY ALL
