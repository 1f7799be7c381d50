calls AS (
    SELECT DISTINCT session_id, call_no, step, path,
           CASE WHEN step = 'chunk' AND regexp_full_match(
                    content, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
                THEN hex(from_base64(content || repeat('=', (4 - length(content) % 4) % 4))) END AS bytes
    FROM transfer_calls
)
