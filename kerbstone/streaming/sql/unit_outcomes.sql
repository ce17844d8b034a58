WITH crashes AS (
    SELECT report_id, max(crash_year) AS latest_year, true AS found FROM {{stg_crash}} GROUP BY 1
), judged AS (
    SELECT CASE WHEN unit_number IS NULL THEN 'bad_unit_number' WHEN found THEN 'accepted'
            ELSE 'orphan' END AS outcome,
        if(outcome = 'accepted', latest_year, NULL) AS crash_year
    FROM {{stg_units}} LEFT JOIN crashes USING (report_id)
    UNION ALL SELECT 'null_id', NULL FROM raw_units WHERE report_id IS NULL
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
