SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS n_entries,
       (sum(count(*)) OVER ())::BIGINT AS n_total
FROM (SELECT DISTINCT * FROM log_entries WHERE message IS NOT NULL)
GROUP BY pattern QUALIFY n_entries * 100 >= n_total
