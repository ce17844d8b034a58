WITH raw_crash AS {{merge_crash_releases}}, raw_units AS {{merge_unit_releases}},
    raw_casualty AS {{merge_casualty_releases}},
models AS (SELECT * FROM {{build_warehouse}} WHERE kind = 'model'),
reports(name, row_count) AS (
    SELECT 'kpi_summary', count(*) FROM {{kpi_summary}}
    UNION ALL SELECT 'severity_series', count(*) FROM {{severity_series}}
    UNION ALL SELECT 'top_locations', count(*) FROM {{top_locations}}
    UNION ALL SELECT 'top_weather', count(*) FROM {{top_weather}}
    UNION ALL SELECT 'casualties_by_age_type', count(*) FROM {{casualties_by_age_type}}
    UNION ALL SELECT 'top_vehicle_types', count(*) FROM {{top_vehicle_types}}
)
SELECT replace(table_name, 'stg_', 'raw_') AS object_name, 'raw' AS layer, 'built' AS status,
    raw_row_count AS row_count
FROM {{check_counts_reconcile}}
UNION ALL SELECT node, if(node LIKE 'stg%', 'staging', 'mart'), status, row_count FROM models
UNION ALL SELECT name, 'report', if(complete, 'built', 'skipped'), if(complete, row_count, NULL)
FROM reports, (SELECT bool_and(status = 'built') AS complete FROM models)
