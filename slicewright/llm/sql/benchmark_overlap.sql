WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, row_number() OVER () AS row_no
    FROM texts
), places AS (
    SELECT row_no, doc_id, item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT DISTINCT item, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM ahead WHERE item IS NOT NULL AND len(run) = least(n_words, 10)
), phrases AS (
    SELECT doc_id, place, array_to_string(run[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(run) WHERE item IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word_no FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE item IS NULL
