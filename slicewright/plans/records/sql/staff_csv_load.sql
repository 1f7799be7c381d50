WITH {{data_lines}},
split AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS has_shape,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM data_lines WHERE regexp_full_match(header, '\x{FEFF}?id,name,email,(department|dept),salary')
),
classified AS (
    SELECT file_id, line_pos,
           CASE WHEN line = '' THEN 'empty' WHEN NOT has_shape THEN 'shape'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'id'
                WHEN NOT regexp_full_match(fields[5], '[0-9]{0,9}') THEN 'salary' ELSE 'ok' END AS status,
           if(status = 'ok', [nullif(field, '') FOR field IN fields], NULL) AS kept
    FROM split
)
SELECT file_id, line_pos, status, kept[1]::BIGINT AS id, kept[2] AS name, kept[3] AS email,
       kept[4] AS department, kept[5]::INT AS salary
FROM classified
