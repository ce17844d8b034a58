WITH csv_texts AS (
    SELECT line_id, file_path, line_text AS text, coalesce(width, 0) AS width
    FROM release_lines
    JOIN release_files USING (file_path)
    LEFT JOIN (
        SELECT file_path, count(*) AS width FROM {{normalize_headers}} GROUP BY 1
    ) USING (file_path)
), nulled AS (
    -- The listed texts stand for a missing value.
    SELECT *, [
        if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
            NULL, field)
        FOR field IN fields
    ] AS found
    FROM {{csv_fields}}
)
SELECT line_id, file_path,
    CASE WHEN found IS NULL OR len(found) > width THEN 'malformed'
        WHEN list_count(found) = 0 THEN 'empty' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN list_resize(found, width) END AS cells
FROM nulled
