-- From records(input, n, size, max_bytes, max_items), n counting from 0: packed, with part_id and pos.
running AS (SELECT *, sum(size) OVER (PARTITION BY input ORDER BY n)::BIGINT AS through FROM records),
reach AS MATERIALIZED (
    SELECT a.input, a.n, least(greatest(b.n, a.n) + 1, a.n + a.max_items) AS next_n
    FROM running a
    ASOF LEFT JOIN running b ON a.input = b.input AND a.through - a.size + a.max_bytes >= b.through
),
starts AS (
    SELECT input, n, next_n, 0::BIGINT AS part_id FROM reach WHERE n = 0
    UNION ALL
    SELECT r.input, r.n, r.next_n, s.part_id + 1
    FROM starts s JOIN reach r ON r.input = s.input AND r.n = s.next_n
),
packed AS (
    SELECT r.*, s.part_id, r.n - s.n AS pos
    FROM records r ASOF JOIN starts s ON r.input = s.input AND r.n >= s.n
)
