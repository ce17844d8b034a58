SELECT *, unit_count / nullif(crash_count, 0) AS units_per_crash,
    (units_per_crash < 1.5 OR units_per_crash > 3.0) IS NOT TRUE AS passed
FROM (
    SELECT max(staging_row_count) FILTER (table_name = 'stg_units') AS unit_count,
        max(staging_row_count) FILTER (table_name = 'stg_crash') AS crash_count
    FROM {{check_counts_reconcile}}
)
