WITH contests AS (
    SELECT year, min(file_path) FILTER (place = 2) AS old_file,
        min(file_path) FILTER (place = 1) AS new_file
    FROM {{year_rivals}} WHERE table_type = 'Crash' AND covering_files > 1 GROUP BY 1
), firsts AS (
    SELECT * FROM {{release_records}} JOIN contests USING (year)
    WHERE status = 'ok' AND report_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_path, year, stem)
), compared AS (
    SELECT list(column_name ORDER BY column_name) AS names FROM {{standard_columns}}
    WHERE table_type = 'Crash' AND column_name NOT IN ('report_id', 'year')
), paired AS (
    SELECT year, stem, old_file, new_file,
        CASE WHEN was.line_id IS NULL THEN 'added' WHEN now.line_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        [name FOR name IN names IF map_contains(was.cell, name) AND map_contains(now.cell, name)
            AND was.cell[name] IS DISTINCT FROM now.cell[name]] AS differing
    FROM (SELECT * FROM firsts WHERE file_path = old_file) AS was
    FULL JOIN (SELECT * FROM firsts WHERE file_path = new_file) AS now
        USING (year, stem, old_file, new_file), compared
)
SELECT * EXCLUDE (differing), coalesce(array_to_string(differing, ','), '') AS changed_columns
FROM paired WHERE change <> 'changed' OR len(differing) > 0
