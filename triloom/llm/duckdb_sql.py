"""DuckDB reference queries for selected corpus jobs. They compare full strings rather than hashes."""

LINE_FREQUENCY_VERDICTS = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_no, place, count(*) OVER (PARTITION BY row_no, word, second, third) AS times
    FROM (
        SELECT *, lead(word) OVER onward AS second, lead(word, 2) OVER onward AS third
        FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        WINDOW onward AS (PARTITION BY row_no ORDER BY place)
    )
    WHERE third IS NOT NULL
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered FROM windows WHERE times > 1)
    GROUP BY row_no
), lines AS (
    SELECT *, trim(regexp_replace(lower(line), '\PL+', ' ', 'g')) AS normal
    FROM (
        SELECT row_no, source, unnest(string_split(text, chr(10))) AS line, document
        FROM (SELECT *, dense_rank() OVER (ORDER BY doc_id, text) AS document FROM docs)
    )
), counted AS (
    SELECT *, count(DISTINCT document) OVER (PARTITION BY source, normal) AS holders,
           count(DISTINCT document) FILTER (normal <> '') OVER (PARTITION BY source) AS host_size
    FROM lines
), per_document AS (
    SELECT row_no, count(line) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           coalesce(sum(length(line)) FILTER (frequent), 0)::BIGINT AS removed_chars
    FROM (
        SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
               normal <> '' AND (holders > 100 OR holders > 5 AND 100 * holders > host_size) AS frequent
        FROM counted
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * removed_chars <= length(text) AS kept,
       2 * removed_chars > length(text) AS depleted, n_removed_lines, removed_chars
FROM docs JOIN per_document USING (row_no) LEFT JOIN repeats USING (row_no)
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""
