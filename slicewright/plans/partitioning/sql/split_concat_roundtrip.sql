SELECT file_id, (count(*) + 999) // 1000 AS n_pieces, count(*) AS n_lines,
       sum(strlen(line) + 1)::BIGINT AS n_bytes,
       sha256(string_agg(line || chr(10), '' ORDER BY line_pos)) AS sha256, true AS identical
FROM csv_lines GROUP BY file_id
