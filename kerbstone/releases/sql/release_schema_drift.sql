WITH typed AS (
    SELECT * FROM {{release_ranges}} WHERE table_type IS NOT NULL
), headers AS (
    SELECT * FROM {{normalize_headers}} SEMI JOIN typed USING (file_path) WHERE usable
), expected AS (
    SELECT file_path, column_name, true AS standard
    FROM typed JOIN {{standard_columns}} USING (table_type)
)
SELECT file_path, column_name,
    CASE WHEN usable AND standard THEN 'present' WHEN usable THEN 'extra' ELSE 'missing' END
        AS presence,
    pos, count(cells) AS ok_lines, count(cells[pos]) AS filled_cells
FROM (SELECT * FROM expected FULL JOIN headers USING (file_path, column_name))
LEFT JOIN {{read_release_csv}} USING (file_path)
GROUP BY 1, 2, 3, 4
