SELECT unit_type, sum(total_units_involved)::BIGINT AS total_units_involved,
    coalesce(sum(mart.total_casualties), 0)::BIGINT AS total_casualties,
    sum(rollover_count)::BIGINT AS rollover_count, sum(fire_count)::BIGINT AS fire_count
FROM {{mart_vehicle_analysis}} AS mart
JOIN {{kpi_summary}} ON crash_year BETWEEN year_min AND year_max
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
