SELECT file_id, line_pos, n // 10000 AS page_id, n % 10000 AS pos,
       if(regexp_full_match(line, ',+'), [], string_split(rtrim(line, ','), ',')) AS fields
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_pos) - 1 AS n FROM csv_lines)
