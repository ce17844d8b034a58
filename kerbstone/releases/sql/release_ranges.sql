SELECT file_path,
    CASE WHEN NOT contains(file_path, '/') AND NOT starts_with(file_path, '.') THEN
        nullif(regexp_extract(file_path, '_DATA_SA_(Crash|Casualty|Units)\.csv$', 1), '')
    END AS table_type,
    CASE WHEN table_type IS NOT NULL AND regexp_matches(file_path, '^20\d\d(-20\d\d)?_')
        THEN TRY_CAST(file_path[1:4] AS INTEGER) END AS start_year,
    CASE WHEN start_year IS NOT NULL AND file_path[5] = '-'
        THEN TRY_CAST(file_path[6:9] AS INTEGER) ELSE start_year END AS end_year
FROM release_files
