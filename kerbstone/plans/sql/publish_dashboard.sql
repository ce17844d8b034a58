SELECT report, dim1, dim2, dim3, amount::BIGINT AS amount FROM (
    SELECT 'top_locations', suburb, lga_name, postcode, total_crashes FROM {{top_locations}}
    UNION ALL SELECT 'kpi_summary', NULL, NULL, NULL, total_crashes FROM {{kpi_summary}}
    UNION ALL SELECT 'top_weather', weather_condition, NULL, NULL, total_crashes
    FROM {{top_weather}}
    UNION ALL SELECT 'severity_series', crash_year::VARCHAR, severity_type, NULL, count
    FROM {{severity_series}} WHERE crash_year BETWEEN 2018 AND 2023
    UNION ALL SELECT 'casualties_by_age_type', age_group, casualty_type, NULL, sum(total_casualties)
    FROM {{mart_casualty_demographics}} WHERE crash_year BETWEEN 2018 AND 2023 GROUP BY 2, 3
    UNION ALL (
        SELECT 'top_vehicle_types', unit_type, NULL, NULL, sum(total_units_involved)
        FROM {{mart_vehicle_analysis}} WHERE crash_year BETWEEN 2018 AND 2023
        GROUP BY 2 ORDER BY 5 DESC, 2 LIMIT 10
    )
) AS figures(report, dim1, dim2, dim3, amount)
