SELECT isodow(crash_at)::INTEGER AS weekday, hour(crash_at)::INTEGER AS hour_of_day,
    count(*) AS total_crashes, count(*) FILTER (dui_involved) AS dui_crashes,
    coalesce(sum(total_fatalities), 0)::BIGINT AS total_fatalities
FROM {{timed_crashes}} GROUP BY 1, 2
