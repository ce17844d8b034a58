WITH split AS (
    SELECT doc_id,
        regexp_extract_all(
            replace(lower(coalesce(text, '')), 'ß', 'ss'),
            '[a-z0-9\x{C0}-\x{1FFF}\x{2040}-\x{2FFF}\x{3040}-\x{10FFFF}]+'
        ) AS words
    FROM documents
),
trigrams AS (
    SELECT doc_id, lag(word, 2) OVER in_order AS first, lag(word) OVER in_order AS second, word
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
ngrams AS (
    SELECT doc_id, unnest(['', word, second || ' ' || word, first || ' ' || second || ' ' || word]) AS ngram
    FROM trigrams
),
elsewhere AS (
    SELECT doc_id, ngram, sum(count(*)) OVER (PARTITION BY ngram) - count(*) AS seen
    FROM ngrams
    GROUP BY doc_id, ngram
),
scored AS (
    SELECT t.doc_id,
        CASE WHEN three.seen > 0 THEN 3 WHEN two.seen > 0 THEN 2 WHEN one.seen > 0 THEN 1 ELSE 0 END AS matched,
        CASE matched
            WHEN 3 THEN three.seen / two_before.seen
            WHEN 2 THEN two.seen / one_before.seen
            WHEN 1 THEN one.seen / total.seen
            ELSE 1 / (total.seen + 1)
        END * pow(0.4, 1 + (second IS NOT NULL)::INTEGER + (first IS NOT NULL)::INTEGER - matched) AS score
    FROM trigrams AS t
    JOIN elsewhere AS total ON total.doc_id = t.doc_id AND total.ngram = ''
    JOIN elsewhere AS one ON one.doc_id = t.doc_id AND one.ngram = word
    LEFT JOIN elsewhere AS two ON two.doc_id = t.doc_id AND two.ngram = second || ' ' || word
    LEFT JOIN elsewhere AS three ON three.doc_id = t.doc_id AND three.ngram = first || ' ' || second || ' ' || word
    LEFT JOIN elsewhere AS one_before ON one_before.doc_id = t.doc_id AND one_before.ngram = second
    LEFT JOIN elsewhere AS two_before ON two_before.doc_id = t.doc_id AND two_before.ngram = first || ' ' || second
)
SELECT doc_id,
    count(score) AS n_words,
    coalesce(sum(log10(score)), 0) AS log10_score,
    [
        count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
        count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)
    ] AS matched_words,
    pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
