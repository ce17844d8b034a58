WITH stg_crash AS {{stg_crash}}, stg_casualty AS {{stg_casualty}}, stg_units AS {{stg_units}},
    trends AS {{mart_crash_severity_trends}}, locations AS {{mart_high_risk_locations}},
    conditions AS {{mart_conditions_analysis}}, people AS {{mart_casualty_demographics}},
    vehicles AS {{mart_vehicle_analysis}}
UNPIVOT (
    SELECT 'stg_crash' AS table_name, count(*) - count(COLUMNS(['report_id', 'crash_year',
        'csef_severity', 'dui_involved', 'drugs_involved', 'total_fatalities', 'total_casualties']))
    FROM stg_crash
    UNION ALL BY NAME SELECT 'stg_casualty' AS table_name,
        count(*) - count(COLUMNS(['report_id', 'casualty_type', 'hospitalised', 'thrown_out']))
    FROM stg_casualty
    UNION ALL BY NAME SELECT 'stg_units' AS table_name,
        count(*) - count(COLUMNS(['report_id', 'unit_type', 'rolled_over', 'caught_fire']))
    FROM stg_units
    UNION ALL BY NAME SELECT 'mart_crash_severity_trends' AS table_name, count(*)
        - count(COLUMNS(['crash_year', 'csef_severity', 'total_crashes', 'total_fatalities']))
    FROM trends
    UNION ALL BY NAME SELECT 'mart_high_risk_locations' AS table_name,
        count(*) - count(COLUMNS(['suburb', 'lga_name', 'total_crashes']))
    FROM locations
    UNION ALL BY NAME SELECT 'mart_conditions_analysis' AS table_name,
        count(*) - count(COLUMNS(['weather_condition', 'road_surface', 'total_crashes']))
    FROM conditions
    UNION ALL BY NAME SELECT 'mart_casualty_demographics' AS table_name,
        count(*) - count(COLUMNS(['crash_year', 'age_group', 'total_casualties']))
    FROM people
    UNION ALL BY NAME SELECT 'mart_vehicle_analysis' AS table_name,
        count(*) - count(COLUMNS(['crash_year', 'unit_type', 'total_units_involved']))
    FROM vehicles
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE null_rows
