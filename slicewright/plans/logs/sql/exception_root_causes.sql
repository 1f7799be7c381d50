WITH traces AS (
    SELECT *, [line FOR line IN string_split(exception, chr(10)) IF starts_with(line, 'Caused by: ')][-1][12:] AS cause
    FROM (SELECT DISTINCT * FROM log_entries WHERE exception <> '')
)
SELECT trim(split_part(coalesce(cause, split_part(exception, chr(10), 1)), ':', 1), ' ' || chr(9) || chr(13))
           AS root_class,
       count(*) AS n_entries, count(cause) AS n_wrapped, count(DISTINCT node_id) AS n_nodes,
       min(epoch_ms) AS first_ms, max(epoch_ms) AS last_ms, rank() OVER (ORDER BY count(*) DESC) AS place
FROM traces GROUP BY root_class
