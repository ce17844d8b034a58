SELECT file_path, files.table_type, count(fate) AS total_lines,
    count(*) FILTER (fate = 'unread') AS unread_lines,
    count(*) FILTER (fate = 'malformed') AS malformed_lines,
    count(*) FILTER (fate = 'empty') AS empty_lines,
    count(*) FILTER (fate = 'filtered') AS filtered_lines,
    count(*) FILTER (fate = 'duplicate') AS duplicate_lines,
    count(*) FILTER (fate = 'loaded') AS loaded_lines
FROM {{release_ranges}} AS files
LEFT JOIN {{line_fates}} USING (file_path)
WHERE files.table_type IS NOT NULL
GROUP BY 1, 2
