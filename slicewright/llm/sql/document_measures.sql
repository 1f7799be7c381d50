WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT n, unnest(words) AS word, unnest(range(len(words))) AS i FROM texts
), triples AS (
    SELECT n, i, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM numbered WINDOW text AS (PARTITION BY n ORDER BY i)
), windows AS (
    SELECT n, i, count(triple) OVER (PARTITION BY n, triple) AS times FROM triples
), repeats AS (
    SELECT n, count(DISTINCT i + step) AS covered
    FROM windows, unnest([0, 1, 2]) AS steps(step) WHERE times > 1 GROUP BY n
), lines AS (
    SELECT n, count(*) - count(DISTINCT line) AS repeated
    FROM texts, unnest(string_split(body, chr(10))) AS split(line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY n
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (n) LEFT JOIN lines USING (n)
