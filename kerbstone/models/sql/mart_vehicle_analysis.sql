SELECT crash_year, unit_type, vehicle_age_group, csef_severity,
    count(*) AS total_units_involved, sum(casualties_in_unit)::BIGINT AS total_casualties,
    count(*) FILTER (rolled_over) AS rollover_count, count(*) FILTER (caught_fire) AS fire_count,
    round(1e5 * rollover_count / total_units_involved) / 1000 AS rollover_rate_pct,
    round(1e5 * fire_count / total_units_involved) / 1000 AS fire_rate_pct,
    count(*) FILTER (dui_involved) AS dui_involved_units,
    count(*) FILTER (drugs_involved) AS drug_involved_units,
    count(*) FILTER (is_towing) AS towing_count
FROM {{unit_context}}
WHERE unit_type IS NOT NULL AND crash_year IS NOT NULL
GROUP BY 1, 2, 3, 4
