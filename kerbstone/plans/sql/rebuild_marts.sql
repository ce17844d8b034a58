SELECT mart, row_count, coalesce(volume, 0)::BIGINT AS volume,
    coalesce(casualties, 0)::BIGINT AS casualties
FROM (
    SELECT 'mart_crash_severity_trends', count(*), sum(total_crashes), sum(total_casualties)
    FROM {{mart_crash_severity_trends}}
    UNION ALL SELECT 'mart_high_risk_locations', count(*), sum(total_crashes), sum(total_casualties)
    FROM {{mart_high_risk_locations}}
    UNION ALL SELECT 'mart_conditions_analysis', count(*), sum(total_crashes), sum(total_casualties)
    FROM {{mart_conditions_analysis}}
    UNION ALL
    SELECT 'mart_casualty_demographics', count(*), sum(total_casualties), sum(total_casualties)
    FROM {{mart_casualty_demographics}}
    UNION ALL
    SELECT 'mart_vehicle_analysis', count(*), sum(total_units_involved), sum(total_casualties)
    FROM {{mart_vehicle_analysis}}
) AS totals(mart, row_count, volume, casualties)
