WITH {{head_lines}},
owned AS (
    SELECT *, max(line_pos) FILTER (epoch_ms IS NOT NULL)
                  OVER (PARTITION BY node_id, file_name ORDER BY line_pos) AS head_pos
    FROM parsed_lines
),
traces AS (
    SELECT node_id, file_name, head_pos, string_agg(line, chr(10) ORDER BY line_pos) AS trace
    FROM owned WHERE epoch_ms IS NULL GROUP BY ALL
)
SELECT node_id, file_name, line_pos, epoch_ms, level, thread, processor, event, logger, message,
       nullif(trace, '') AS exception
FROM owned LEFT JOIN traces USING (node_id, file_name, head_pos) WHERE epoch_ms IS NOT NULL
