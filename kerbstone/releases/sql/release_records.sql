-- Every line of every typed file, with a map from usable column names to its cells,
-- and its numbers in a form that compares by value.
WITH headers AS (
    SELECT file_path, list(column_name ORDER BY pos) AS names, list(pos ORDER BY pos) AS positions
    FROM {{normalize_headers}} WHERE usable GROUP BY 1
), mapped AS (
    SELECT line_id, file_path, table_type, start_year, end_year, status,
        map(names, [cells[pos] FOR pos IN positions]) AS cell
    FROM {{read_release_csv}}
    JOIN {{release_ranges}} USING (file_path)
    LEFT JOIN headers USING (file_path)
    WHERE table_type IS NOT NULL
), numbered AS (
    SELECT *, [
        coalesce(TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
            AS DECIMAL(18, 6))::VARCHAR, text)
        FOR text IN [
            cell['year'], cell['unit_no'], cell['und_unit_number'], cell['casualty_number']
        ]
    ] AS numbers
    FROM mapped
)
SELECT * EXCLUDE (numbers), cell['report_id'] AS report_id,
    regexp_replace(report_id, '-[^-]*$', '') AS stem,
    TRY_CAST(regexp_extract(numbers[1], '^(\d+)\.0{6}$', 1) AS INTEGER) AS year,
    CASE table_type
        WHEN 'Crash' THEN [report_id]
        WHEN 'Units' THEN [report_id, numbers[2]]
        ELSE [report_id, numbers[3], numbers[4]] END AS key
FROM numbered
