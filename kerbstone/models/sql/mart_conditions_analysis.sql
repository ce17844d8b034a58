SELECT weather_condition, road_surface, moisture_condition, day_or_night, speed_limit,
    count(*) AS total_crashes, sum(total_fatalities)::BIGINT AS total_fatalities,
    sum(total_serious_injuries)::BIGINT AS total_serious_injuries,
    sum(total_minor_injuries)::BIGINT AS total_minor_injuries,
    sum(total_casualties)::BIGINT AS total_casualties,
    count(*) FILTER (csef_severity = '4: Fatal') AS fatal_crashes,
    count(*) FILTER (csef_severity = '3: SI') AS serious_injury_crashes,
    round(1e5 * sum(total_fatalities) / total_crashes) / 1000 AS fatality_rate_pct,
    round(1e5 * sum(total_serious_injuries) / total_crashes) / 1000 AS serious_injury_rate_pct,
    count(*) FILTER (dui_involved) AS dui_crashes, count(*) FILTER (drugs_involved) AS drug_crashes
FROM {{stg_crash}}
WHERE weather_condition IS NOT NULL AND road_surface IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
