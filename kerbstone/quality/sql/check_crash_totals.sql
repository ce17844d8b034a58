WITH stated AS (
    SELECT report_id, unnest(['units', 'casualties', 'fatalities']) AS measure,
        unnest([max(total_units), max(total_casualties), max(total_fatalities)]) AS stated
    FROM {{stg_crash}} GROUP BY 1
), counted(report_id, measure, found) AS (
    SELECT report_id, 'units', count(DISTINCT [unit_number]) FROM {{stg_units}} GROUP BY 1
    UNION ALL SELECT report_id, 'casualties', count(DISTINCT [unit_number, casualty_number])
    FROM {{stg_casualty}} GROUP BY 1
    UNION ALL SELECT report_id, 'fatalities', count(DISTINCT [unit_number, casualty_number])
    FROM {{stg_casualty}} WHERE injury_extent = 'Fatal' GROUP BY 1
)
SELECT report_id, measure, stated.stated, coalesce(found, 0) AS counted
FROM stated LEFT JOIN counted USING (report_id, measure)
WHERE stated.stated IS DISTINCT FROM coalesce(found, 0)
