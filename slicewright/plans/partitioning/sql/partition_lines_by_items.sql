WITH {{data_lines}}
SELECT file_id, line_pos, n // 25 AS part_id, n % 25 AS pos FROM data_lines
