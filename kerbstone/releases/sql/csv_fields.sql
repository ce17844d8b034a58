-- The unquoted fields of each `text` in `csv_texts`; null where the quoting is broken.
SELECT *,
    CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM csv_texts
