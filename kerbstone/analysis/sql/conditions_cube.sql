SELECT grouping(weather_condition, road_surface, moisture_condition, day_or_night, speed_limit)
        ::INTEGER AS rolled_up,
    weather_condition, road_surface, moisture_condition, day_or_night, speed_limit,
    count(*) AS total_crashes,
    coalesce(sum(COLUMNS(['total_fatalities', 'total_serious_injuries'])), 0)::BIGINT,
    1e2 * coalesce(sum(total_fatalities), 0) / count(*) AS fatality_rate_pct
FROM {{stg_crash}}
WHERE weather_condition IS NOT NULL AND road_surface IS NOT NULL
GROUP BY CUBE (weather_condition, road_surface, moisture_condition, day_or_night, speed_limit)
HAVING count(*) > 0
