SELECT weather_condition,
    coalesce(sum(total_crashes), 0)::BIGINT AS total_crashes,
    coalesce(sum(total_fatalities), 0)::BIGINT AS total_fatalities,
    coalesce(sum(total_serious_injuries), 0)::BIGINT AS total_serious_injuries
FROM {{mart_conditions_analysis}}
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
