runs AS (
    SELECT node_id, m.f AS file_format, m.p::BIGINT AS p, m.b::BIGINT AS b, m.n::BIGINT AS n, m.t::BIGINT AS t
    FROM (
        SELECT node_id, regexp_extract(
            line,
            'SFTP (CSV|JSON) partition complete: file=.* partitions=(\d{1,12}) totalBytes=(\d{1,12}) total(?:Lines|Items)=(\d{1,12}) elapsed=(\d{1,12})ms$',
            ['f', 'p', 'b', 'n', 't']) AS m
        FROM log_lines
    )
    WHERE m.f <> ''
)
