SELECT age_group, casualty_type, sum(mart.total_casualties)::BIGINT AS total_casualties
FROM {{mart_casualty_demographics}} AS mart
JOIN {{kpi_summary}} ON crash_year BETWEEN year_min AND year_max
GROUP BY 1, 2
