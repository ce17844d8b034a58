WITH checks AS (
    SELECT *, split_part(check_name, '.', 1) AS on_table FROM {{check_suite}}
), marts AS (
    SELECT *, EXISTS (
        SELECT 1 FROM checks WHERE status = 'fail' AND (
            on_table IN ('raw_crash', 'stg_crash')
            OR on_table = 'stg_units' AND mart = 'mart_vehicle_analysis'
            OR on_table = 'stg_casualty' AND mart = 'mart_casualty_demographics')
    ) AS blocked
    FROM {{rebuild_marts}}
)
SELECT table_name AS node, 'model' AS kind, 'built' AS status, staging_row_count AS row_count
FROM {{check_counts_reconcile}}
UNION ALL SELECT mart, 'model', if(blocked, 'skipped', 'built'), if(blocked, NULL, row_count)
FROM marts
UNION ALL SELECT check_name, 'check', if(blocked, 'skipped', status), if(blocked, NULL, failures)
FROM checks LEFT JOIN marts ON mart = on_table
