SELECT *, staging_row_count = raw_row_count AS passed FROM (
    SELECT 'stg_crash', count(report_id), count(*) FROM raw_crash
    UNION ALL SELECT 'stg_units', count(report_id), count(*) FROM raw_units
    UNION ALL SELECT 'stg_casualty', count(report_id), count(*) FROM raw_casualty
) AS counts(table_name, staging_row_count, raw_row_count)
