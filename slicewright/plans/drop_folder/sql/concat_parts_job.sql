WITH sources AS (
    SELECT file_id, encode(string_agg(line || chr(10), '' ORDER BY line_pos)) AS content
    FROM csv_lines GROUP BY file_id
), placed AS (
    SELECT *, sum(octet_length(content)) OVER (ORDER BY file_id)::BIGINT AS beyond,
        beyond - octet_length(content) AS origin
    FROM sources
), stretches AS (
    SELECT *, greatest(origin, part_no * 1048576) AS target_offset,
        least(beyond, (part_no + 1) * 1048576) - target_offset AS n_bytes, target_offset - origin AS source_offset
    FROM (SELECT *, unnest(range(origin // 1048576, (beyond - 1) // 1048576 + 1)) AS part_no FROM placed)
)
SELECT part_no, file_id, printf('part_%019d', part_no) AS name, source_offset,
    target_offset % 1048576 AS part_offset, target_offset, n_bytes,
    sha256(content[source_offset + 1:source_offset + n_bytes]) AS sha256
FROM stretches
