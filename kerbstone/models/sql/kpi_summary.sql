SELECT min(crash_year) AS year_min, max(crash_year) AS year_max,
    coalesce(array_to_string(list_sort(list(DISTINCT crash_year)), ','), '') AS years,
    coalesce(sum(total_crashes), 0)::BIGINT AS total_crashes,
    coalesce(sum(total_fatalities), 0)::BIGINT AS total_fatalities,
    coalesce(sum(total_serious_injuries), 0)::BIGINT AS total_serious_injuries,
    coalesce(sum(total_casualties), 0)::BIGINT AS total_casualties
FROM {{mart_crash_severity_trends}}
