parsed_lines AS (
    SELECT *, epoch_ms(try_strptime(time, '%Y-%m-%d %H:%M:%S,%g')) AS epoch_ms
    FROM (
        SELECT *, unnest(regexp_extract(
            line,
            '(?s)^(\w+) +(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) \[(.*?)\] \[processor: (.*?); event: (.*?)\] (.*?): (.*)$',
            ['level', 'time', 'thread', 'processor', 'event', 'logger', 'message']))
        FROM log_lines
    )
)
