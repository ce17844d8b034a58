SELECT *,
    CASE WHEN file_path IN (SELECT file_path FROM {{year_owner}}) THEN 'used'
        WHEN start_year IS NOT NULL THEN 'superseded'
        WHEN table_type IS NOT NULL THEN 'unparseable'
        ELSE 'ignored' END AS status
FROM {{release_ranges}}
