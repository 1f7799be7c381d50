WITH kept AS (
    SELECT * FROM log_lines WHERE contains(lower(line), 'error')
    QUALIFY row_number() OVER (PARTITION BY node_id, file_name ORDER BY line_pos DESC) <= 50
)
SELECT node_id, file_name, row_number() OVER (file ORDER BY line_pos) - 1 AS pos, line_pos, line,
       count(*) OVER file AS n_matches
FROM kept WINDOW file AS (PARTITION BY node_id, file_name)
