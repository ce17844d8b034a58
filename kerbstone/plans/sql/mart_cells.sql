-- Every measure of every mart as a row, with the mart row's key as text.
SELECT 'mart_crash_severity_trends' AS mart, measure, value,
    [crash_year::VARCHAR, csef_severity] AS key
FROM {{mart_crash_severity_trends}} UNPIVOT INCLUDE NULLS (value FOR measure IN (
    COLUMNS(* EXCLUDE (crash_year, csef_severity))
))
UNION ALL
SELECT 'mart_high_risk_locations' AS mart, measure, value,
    [suburb, lga_name, postcode] AS key
FROM {{mart_high_risk_locations}} UNPIVOT INCLUDE NULLS (value FOR measure IN (
    COLUMNS(* EXCLUDE (suburb, lga_name, postcode))
))
UNION ALL
SELECT 'mart_conditions_analysis' AS mart, measure, value,
    [weather_condition, road_surface, moisture_condition, day_or_night, speed_limit::VARCHAR] AS key
FROM {{mart_conditions_analysis}} UNPIVOT INCLUDE NULLS (value FOR measure IN (
    COLUMNS(* EXCLUDE (weather_condition, road_surface, moisture_condition, day_or_night, speed_limit))
))
UNION ALL
SELECT 'mart_casualty_demographics' AS mart, measure, value,
    [crash_year::VARCHAR, age_group, sex, casualty_type, injury_extent, csef_severity] AS key
FROM {{mart_casualty_demographics}} UNPIVOT INCLUDE NULLS (value FOR measure IN (
    COLUMNS(* EXCLUDE (crash_year, age_group, sex, casualty_type, injury_extent, csef_severity))
))
UNION ALL
SELECT 'mart_vehicle_analysis' AS mart, measure, value,
    [crash_year::VARCHAR, unit_type, vehicle_age_group, csef_severity] AS key
FROM {{mart_vehicle_analysis}} UNPIVOT INCLUDE NULLS (value FOR measure IN (
    COLUMNS(* EXCLUDE (crash_year, unit_type, vehicle_age_group, csef_severity))
))
