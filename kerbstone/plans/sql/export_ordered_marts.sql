WITH placed(mart, sort1, sort2, position) AS (
    SELECT 'mart_crash_severity_trends', crash_year::VARCHAR, csef_severity,
        row_number() OVER (ORDER BY crash_year, csef_severity)
    FROM {{mart_crash_severity_trends}}
    UNION ALL SELECT 'mart_high_risk_locations', total_fatalities::VARCHAR, total_crashes::VARCHAR,
        row_number() OVER (ORDER BY total_fatalities DESC NULLS LAST, total_crashes DESC)
    FROM {{mart_high_risk_locations}}
    UNION ALL SELECT 'mart_conditions_analysis', total_fatalities::VARCHAR, total_crashes::VARCHAR,
        row_number() OVER (ORDER BY total_fatalities DESC NULLS LAST, total_crashes DESC)
    FROM {{mart_conditions_analysis}}
    UNION ALL SELECT 'mart_casualty_demographics', crash_year::VARCHAR, total_casualties::VARCHAR,
        row_number() OVER (ORDER BY crash_year NULLS LAST, total_casualties DESC)
    FROM {{mart_casualty_demographics}}
    UNION ALL SELECT 'mart_vehicle_analysis', crash_year::VARCHAR, total_units_involved::VARCHAR,
        row_number() OVER (ORDER BY crash_year NULLS LAST, total_units_involved DESC)
    FROM {{mart_vehicle_analysis}}
)
SELECT mart, sort1, sort2, min(position) AS first_row, max(position) AS last_row
FROM placed GROUP BY ALL
