SELECT lga_name, window_start, count(DISTINCT report_id) AS crashes,
    count(DISTINCT report_id) FILTER (csef_severity IN ('3: SI', '4: Fatal')) AS severe_crashes
FROM (
    SELECT *, date_trunc('week', crash_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM {{timed_crashes}} WHERE lga_name IS NOT NULL AND crash_at IS NOT NULL
) GROUP BY 1, 2
