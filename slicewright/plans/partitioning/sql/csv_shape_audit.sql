WITH {{data_lines}},
headers AS (SELECT file_id, arg_min(line, line_pos) AS header FROM csv_lines GROUP BY file_id)
SELECT file_id, starts_with(header, chr(65279)) AS has_bom, count(n) AS n_data_lines,
       count(*) FILTER (line = '') AS n_empty,
       count(*) FILTER (line <> '' AND len(string_split(line, ',')) <> len(string_split(header, ','))) AS n_ragged,
       count(*) FILTER (len(string_split(line, '"')) % 2 = 0) AS n_odd_quotes,
       count(*) FILTER (regexp_replace(line, '^\x{FEFF}', '') = regexp_replace(header, '^\x{FEFF}', ''))
           AS n_header_copies,
       count(*) FILTER (header_size + size > 1024) AS n_oversize,
       max(size) AS max_line_bytes
FROM headers LEFT JOIN data_lines USING (file_id, header)
GROUP BY file_id, header
