data_lines AS (
    SELECT *, file_id AS input, strlen(line) + 1 AS size, row_number() OVER file - 2 AS n,
           first_value(line) OVER file AS header, strlen(first_value(line) OVER file) + 1 AS header_size
    FROM csv_lines WINDOW file AS (PARTITION BY file_id ORDER BY line_pos)
    QUALIFY n >= 0
)
