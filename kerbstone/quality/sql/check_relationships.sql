SELECT table_name, report_id, count(*) AS orphan_rows
FROM (
    SELECT 'stg_units' AS table_name, report_id FROM raw_units
    UNION ALL SELECT 'stg_casualty', report_id FROM raw_casualty
) ANTI JOIN raw_crash USING (report_id)
WHERE report_id IS NOT NULL
GROUP BY ALL
