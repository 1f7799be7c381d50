files AS (
    SELECT *, length(hex(content)) // 2 AS n_bytes,
           len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) AS n_lines
    FROM (
        SELECT * FROM uploads
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) = 1
    )
)
