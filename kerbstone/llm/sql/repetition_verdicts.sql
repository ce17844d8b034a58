WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents
),
split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS run
    FROM words
),
repeated AS (
    SELECT doc_id, size, place
    FROM runs, unnest([3, 5, 6, 7, 8, 9, 10]) AS sizes(size)
    WHERE len(run) >= size
    QUALIFY count(*) OVER (PARTITION BY doc_id, size, array_to_string(run[:size], ' ')) > 1
),
covered AS (
    SELECT DISTINCT doc_id, size, unnest(range(place, place + size)) AS place FROM repeated
),
by_ngram AS (
    SELECT doc_id,
        count(*) FILTER (size = 3) AS n_repeat_words,
        sum(length(word)) FILTER (size = 5) AS dup_5gram_chars,
        sum(length(word)) FILTER (size = 6) AS dup_6gram_chars,
        sum(length(word)) FILTER (size = 7) AS dup_7gram_chars,
        sum(length(word)) FILTER (size = 8) AS dup_8gram_chars,
        sum(length(word)) FILTER (size = 9) AS dup_9gram_chars,
        sum(length(word)) FILTER (size = 10) AS dup_10gram_chars
    FROM covered JOIN words USING (doc_id, place)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) AS copies, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line
),
by_line AS (
    SELECT doc_id, sum(copies) AS n_lines, sum(copies - 1) AS n_dup_lines,
        sum((copies - 1) * chars) AS dup_line_chars
    FROM lines
    WHERE chars > 0
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0)::BIGINT AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lines, 0)::BIGINT AS n_lines,
        coalesce(dup_line_chars, 0)::BIGINT AS dup_line_chars,
        coalesce(dup_5gram_chars, 0)::BIGINT AS dup_5gram_chars,
        coalesce(dup_6gram_chars, 0)::BIGINT AS dup_6gram_chars,
        coalesce(dup_7gram_chars, 0)::BIGINT AS dup_7gram_chars,
        coalesce(dup_8gram_chars, 0)::BIGINT AS dup_8gram_chars,
        coalesce(dup_9gram_chars, 0)::BIGINT AS dup_9gram_chars,
        coalesce(dup_10gram_chars, 0)::BIGINT AS dup_10gram_chars
    FROM split LEFT JOIN by_ngram USING (doc_id) LEFT JOIN by_line USING (doc_id)
),
judged AS (
    SELECT *,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        list_filter([
            if(100 * n_dup_lines > 30 * n_lines, 'n_dup_lines', NULL),
            if(100 * dup_line_chars > 20 * word_chars, 'dup_line_chars', NULL),
            if(100 * dup_5gram_chars > 15 * word_chars, 'dup_5gram_chars', NULL),
            if(100 * dup_6gram_chars > 14 * word_chars, 'dup_6gram_chars', NULL),
            if(100 * dup_7gram_chars > 13 * word_chars, 'dup_7gram_chars', NULL),
            if(100 * dup_8gram_chars > 12 * word_chars, 'dup_8gram_chars', NULL),
            if(100 * dup_9gram_chars > 11 * word_chars, 'dup_9gram_chars', NULL),
            if(100 * dup_10gram_chars > 10 * word_chars, 'dup_10gram_chars', NULL)
        ], lambda name: name IS NOT NULL) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND len(failed_rules) = 0 AS kept,
    n_lines, dup_line_chars, dup_5gram_chars, dup_6gram_chars, dup_7gram_chars, dup_8gram_chars,
    dup_9gram_chars, dup_10gram_chars, failed_rules
FROM judged
