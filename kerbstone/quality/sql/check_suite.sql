WITH bad_values AS {{check_accepted_values}}, orphans AS {{check_relationships}},
    repeats AS {{check_unique_keys}},
children(table_name) AS (VALUES ('stg_units'), ('stg_casualty')),
listed(table_name, column_name) AS (VALUES
    ('stg_crash', 'csef_severity'), ('stg_crash', 'day_or_night'),
    ('stg_casualty', 'casualty_type'), ('mart_casualty_demographics', 'age_group')
), results(check_name, failures) AS (
    SELECT table_name || '.not_null.' || column_name, null_rows FROM {{check_not_null}}
    UNION ALL SELECT table_name || '.accepted_values.' || column_name, count(bad_value)
    FROM listed LEFT JOIN bad_values USING (table_name, column_name) GROUP BY 1
    UNION ALL SELECT 'stg_crash.unique.report_id', count(*) FROM {{check_unique_report}}
    UNION ALL SELECT table_name || '.relationships.report_id', coalesce(sum(orphan_rows), 0)
    FROM children LEFT JOIN orphans USING (table_name) GROUP BY 1
    UNION ALL SELECT table_name || '.unique_key', count(row_count)
    FROM children LEFT JOIN repeats USING (table_name) GROUP BY 1
    UNION ALL SELECT table_name || '.count_reconciles', if(passed, 0, 1)
    FROM {{check_counts_reconcile}}
    UNION ALL SELECT 'stg_units.units_per_crash', if(passed, 0, 1) FROM {{check_units_per_crash}}
    UNION ALL SELECT 'raw_crash.single_release', count(*) FROM {{check_single_release}}
)
SELECT check_name, if(check_name = 'stg_units.not_null.unit_type', 'warn', 'error') AS severity,
    failures::BIGINT AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM results
