WITH named AS (
    SELECT *, regexp_replace(file_name, '(-[0-9]{1,9})?\.log$', '') AS app,
           try_cast(regexp_extract(file_name, '-([0-9]{1,9})\.log$', 1) AS BIGINT) AS roll
    FROM log_lines WHERE ends_with(file_name, '.log')
),
ordered AS (
    SELECT *, row_number() OVER in_log AS n, lead(line) OVER in_log AS next_line
    FROM named WINDOW in_log AS (PARTITION BY node_id, app ORDER BY roll NULLS LAST, file_name, line_pos)
),
kept AS (
    SELECT * FROM ordered WHERE contains(lower(line), 'error')
    QUALIFY row_number() OVER (PARTITION BY node_id, app ORDER BY n DESC) <= 50
)
SELECT node_id, app, row_number() OVER (PARTITION BY node_id, app ORDER BY n) - 1 AS pos,
       file_name, line_pos, line, next_line
FROM kept
