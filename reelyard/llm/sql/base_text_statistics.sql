WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT row_no, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (
        SELECT row_no, list_zip(words, words[2:], words[3:], words[4:], words[5:], true) AS runs
        FROM split
        WHERE len(words) >= 5
    )
), repeated AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT row_no, unnest(range(place, place + 5)) AS covered
        FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * coalesce(repeated.n_repeat_words, 0) > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row_no)
