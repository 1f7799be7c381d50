WITH {{data_lines}},
headers AS (SELECT file_id, arg_min(line, line_pos) AS header FROM csv_lines GROUP BY file_id)
SELECT header, len(string_split(header, ',')) AS n_fields, count(DISTINCT file_id) AS n_files,
       count(n) AS n_data_lines, coalesce(sum(size), 0)::BIGINT AS data_bytes
FROM headers LEFT JOIN data_lines USING (file_id, header)
GROUP BY header
