WITH crashes AS (
    SELECT report_id, count(*) AS crash_rows, count(crash_year) AS dated_rows
    FROM {{stg_crash}} GROUP BY 1
), staged(mart, complete, times) AS (
    SELECT 'mart_crash_severity_trends', crash_year IS NOT NULL AND csef_severity IS NOT NULL, 1
    FROM {{stg_crash}}
    UNION ALL SELECT 'mart_high_risk_locations', suburb IS NOT NULL AND lga_name IS NOT NULL, 1
    FROM {{stg_crash}}
    UNION ALL
    SELECT 'mart_conditions_analysis', weather_condition IS NOT NULL AND road_surface IS NOT NULL, 1
    FROM {{stg_crash}}
    UNION ALL SELECT 'mart_casualty_demographics', sex IS NOT NULL AND casualty_type IS NOT NULL,
        coalesce(crash_rows, 1)
    FROM {{stg_casualty}} LEFT JOIN crashes USING (report_id)
    UNION ALL SELECT 'mart_vehicle_analysis', unit_type IS NOT NULL, coalesce(dated_rows, 0)
    FROM {{stg_units}} LEFT JOIN crashes USING (report_id)
), sized AS (
    SELECT mart, volume,
        CASE mart
            WHEN 'mart_casualty_demographics' THEN (SELECT count(*) FROM raw_casualty)
            WHEN 'mart_vehicle_analysis' THEN (SELECT count(*) FROM raw_units)
            ELSE (SELECT count(*) FROM raw_crash) END AS source_rows
    FROM {{rebuild_marts}}
)
SELECT mart, source_rows,
    source_rows - count(complete) AS null_id_rows,
    count(*) FILTER (NOT complete) AS missing_value_rows,
    count(*) FILTER (complete AND times = 0) AS no_crash_rows,
    count(*) FILTER (complete AND times > 0) AS counted_rows,
    coalesce(sum(times) FILTER (complete), 0)::BIGINT - counted_rows AS extra_counts,
    volume,
    volume = counted_rows + extra_counts AS balanced
FROM sized LEFT JOIN staged USING (mart)
GROUP BY mart, source_rows, volume
