WITH baskets AS (
    SELECT list_sort(list_distinct([
            'stats_area=' || stats_area, 'position_type=' || position_type,
            'crash_type=' || crash_type, 'day_or_night=' || day_or_night,
            'speed_limit=' || speed_limit, 'road_surface=' || road_surface,
            'moisture_condition=' || moisture_condition, 'weather_condition=' || weather_condition,
            'traffic_controls=' || traffic_controls, if(dui_involved, 'dui_involved=true', NULL),
            if(drugs_involved, 'drugs_involved=true', NULL)
        ])) AS items,
        count(*) FILTER (csef_severity IN ('3: SI', '4: Fatal')) AS severe, count(*) AS crashes
    FROM {{stg_crash}} GROUP BY 1
), subsets AS (
    SELECT *, [item FOR item, i IN items IF (mask >> (i - 1)) & 1 = 1] AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM baskets)
)
SELECT array_to_string(chosen, ' & ') AS pattern, len(chosen)::INTEGER AS item_count,
    sum(severe)::BIGINT AS severe_crashes, sum(crashes)::BIGINT AS all_crashes,
    sum(severe) / sum(crashes) / (SELECT sum(severe) / sum(crashes) FROM baskets) AS lift
FROM subsets GROUP BY chosen
HAVING severe_crashes > 0 AND 50 * severe_crashes >= (SELECT sum(severe) FROM baskets)
