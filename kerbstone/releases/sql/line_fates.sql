WITH unit_keys AS (
    SELECT column_name FROM {{release_plan}} JOIN {{normalize_headers}} USING (file_path)
    WHERE table_type = 'Units' AND column_name IN ('report_id', 'unit_no')
), lines AS (
    SELECT records.* EXCLUDE (key), file_rank,
        if(records.table_type = 'Units' AND NOT EXISTS (FROM unit_keys),
            list_sort([e.key || '=' || e.value FOR e IN map_entries(cell) IF e.value IS NOT NULL]),
            records.key) AS key,
        coalesce(list_contains(string_split(years, ','), year::VARCHAR), false) AS owns_year
    FROM {{release_records}} AS records
    LEFT JOIN {{release_plan}} USING (file_path)
), parents AS (
    SELECT DISTINCT report_id AS parent_id, true AS has_parent
    FROM lines WHERE table_type = 'Crash' AND status = 'ok' AND owns_year
), screened AS (
    SELECT lines.*,
        CASE WHEN file_rank IS NULL THEN 'unread'
            WHEN status <> 'ok' THEN status
            WHEN table_type = 'Crash' THEN if(owns_year, NULL, 'filtered')
            WHEN has_parent IS NULL AND 'Crash' IN (SELECT table_type FROM {{year_owner}})
                THEN 'filtered' END AS rejection
    FROM lines LEFT JOIN parents ON report_id IS NOT DISTINCT FROM parent_id
)
SELECT *, coalesce(rejection, if(
    row_number() OVER (PARTITION BY table_type, rejection, key ORDER BY file_rank, line_id) = 1,
    'loaded', 'duplicate')) AS fate
FROM screened
