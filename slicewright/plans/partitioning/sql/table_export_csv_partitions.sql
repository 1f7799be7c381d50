WITH RECURSIVE lines AS (
    SELECT o_orderkey, 'o_orderkey,o_custkey,o_orderstatus,o_orderdate,o_orderpriority' || chr(10) AS header,
           array_to_string([
               if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
               FOR field IN [o_orderkey::VARCHAR, o_custkey::VARCHAR, o_orderstatus,
                             strftime(o_orderdate, '%Y-%m-%d'), o_orderpriority]
           ], ',') || chr(10) AS line
    FROM orders
),
records AS (
    SELECT *, 0 AS input, row_number() OVER (ORDER BY o_orderkey) - 1 AS n, strlen(line) AS size,
           102400 - strlen(header) AS max_bytes, NULL::BIGINT AS max_items
    FROM lines
),
{{greedy_fill}}
SELECT part_id, min(o_orderkey) AS first_key, max(o_orderkey) AS last_key, count(*) AS n_items,
       (strlen(header) + sum(size))::BIGINT AS n_bytes,
       sha256(header || string_agg(line, '' ORDER BY n)) AS sha256
FROM packed GROUP BY part_id, header
