SELECT node_id, floor(epoch_ms / 300000)::BIGINT * 300000 AS period_ms, level, count(*) AS n_entries,
       count(exception) AS n_exceptions
FROM (SELECT DISTINCT * FROM log_entries) GROUP BY ALL
