SELECT files.table_type, count(DISTINCT file_path) AS file_count,
    count(*) FILTER (status = 'ok') AS naive_rows,
    count(*) FILTER (fate = 'loaded') AS resolved_rows,
    1e2 * (naive_rows - resolved_rows) / nullif(resolved_rows, 0) AS inflation_pct
FROM {{release_ranges}} AS files
LEFT JOIN {{line_fates}} USING (file_path)
WHERE files.start_year IS NOT NULL
GROUP BY 1
