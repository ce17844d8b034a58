WITH unit_types AS (
    SELECT report_id, unit_number, min(unit_type) AS unit_type FROM {{stg_units}} GROUP BY ALL
), devices AS (
    SELECT *, unnest(['seat_belt', 'helmet']) AS device,
        lower(trim(unnest([seat_belt, helmet]), ' ')) AS cell
    FROM {{stg_casualty}} LEFT JOIN unit_types USING (report_id, unit_number)
)
SELECT unit_type, device, if(cell IN ('worn', 'not worn', 'unknown'), cell, 'other') AS wearing,
    count(*) AS casualties, count(*) FILTER (hospitalised) AS hospitalised_count,
    count(*) FILTER (thrown_out) AS thrown_out_count,
    count(*) FILTER (injury_extent IN ('Serious', 'Fatal')) AS severe_count,
    1e2 * severe_count / casualties AS severe_rate_pct
FROM devices WHERE cell IS NOT NULL GROUP BY 1, 2, 3
