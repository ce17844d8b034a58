SELECT *, count(*) AS row_count FROM (
    SELECT 'stg_casualty' AS table_name, report_id, unit_number, casualty_number
    FROM {{stg_casualty}}
    UNION ALL SELECT 'stg_units', report_id, unit_number, NULL FROM {{stg_units}}
) GROUP BY ALL HAVING row_count > 1
