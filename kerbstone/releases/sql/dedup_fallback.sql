WITH key_parts(table_type, place, column_name) AS (VALUES
    ('Crash', 1, 'report_id'), ('Units', 1, 'report_id'), ('Units', 2, 'unit_no'),
    ('Casualty', 1, 'report_id'), ('Casualty', 2, 'und_unit_number'),
    ('Casualty', 3, 'casualty_number')
), files AS (
    SELECT file_path,
        coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (usable), '') AS keys_used,
        count(usable) = count(*) AS key_complete
    FROM {{release_ranges}}
    JOIN key_parts USING (table_type)
    LEFT JOIN (SELECT * FROM {{normalize_headers}} WHERE usable) USING (file_path, column_name)
    GROUP BY 1
)
SELECT file_path, keys_used, key_complete, count(*) FILTER (status = 'ok') AS rows_before,
    count(DISTINCT if(keys_used = '', coalesce(map_values(cell), []), key)) FILTER (status = 'ok')
        AS rows_after
FROM files LEFT JOIN {{release_records}} USING (file_path)
GROUP BY 1, 2, 3
