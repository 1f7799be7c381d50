WITH parsed AS (
    SELECT request_id,
           try_cast(regexp_extract(coalesce(partition_size, '50'), '^-?[0-9]{1,9}$') AS BIGINT) AS size,
           CASE coalesce(size_unit, 'MB') WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576
                                          WHEN 'GB' THEN 1073741824 END AS unit,
           try_cast(regexp_extract(coalesce(max_items, '0'), '^-?[0-9]{1,9}$') AS BIGINT) AS items
    FROM partition_requests
),
classified AS (
    SELECT *, CASE WHEN size IS NULL THEN 'size' WHEN unit IS NULL THEN 'unit' WHEN items IS NULL THEN 'items'
                   WHEN size <= 0 AND items <= 0 THEN 'no_limit' END AS reason
    FROM parsed
)
SELECT request_id, if(reason IS NULL, 'OK', 'INVALID_PARAMETER') AS status, reason,
       if(reason IS NULL, greatest(size, 0) * unit, NULL) AS limit_bytes,
       if(reason IS NULL, greatest(items, 0), NULL) AS limit_items
FROM classified
