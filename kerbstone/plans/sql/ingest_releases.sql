WITH files AS (
    SELECT table_type, count(DISTINCT file_path) AS files_used,
        count(DISTINCT column_name) FILTER (usable) AS column_count
    FROM {{release_plan}} LEFT JOIN {{normalize_headers}} USING (file_path) GROUP BY 1
)
SELECT 'raw_' || lower(table_type) AS table_name, files_used, column_count,
    count(*) FILTER (fate IN ('loaded', 'duplicate')) AS rows_before,
    count(*) FILTER (fate = 'loaded') AS rows_after,
    count(*) FILTER (fate = 'duplicate') AS duplicates_removed
FROM files LEFT JOIN {{line_fates}} USING (table_type)
GROUP BY 1, 2, 3
