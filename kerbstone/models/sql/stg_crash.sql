WITH decimals AS (
    SELECT *,
        regexp_extract(COLUMNS('^(accloc_.|year|month|day|area_speed|total_.*)$'),
            '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS "decimal_\1"
    FROM raw_crash WHERE report_id IS NOT NULL
), ints AS (
    SELECT *,
        TRY_CAST(round(TRY_CAST(COLUMNS('^decimal_(.*)') AS DOUBLE)) AS INTEGER) AS "int_\1",
        lower(regexp_replace(month, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS spelling
    FROM decimals
), months AS (
    SELECT DISTINCT number::INTEGER AS number,
        unnest([lower(monthname(make_date(2000, number, 1))),
                lower(monthname(make_date(2000, number, 1)))[:3]]) AS spelling
    FROM range(1, 13) AS numbers(number)
)
SELECT report_id, stats_area, suburb, postcode, lga_name,
    TRY_CAST(decimal_accloc_x AS DOUBLE) AS longitude,
    TRY_CAST(decimal_accloc_y AS DOUBLE) AS latitude,
    position_type, unique_loc, int_year AS crash_year,
    coalesce(months.number, int_month) AS crash_month, month AS crash_month_name,
    int_day AS crash_day, time AS crash_time, crash_date_time, csef_severity, crash_type,
    daynight AS day_or_night, unit_resp AS responsible_unit, int_area_speed AS speed_limit,
    road_surface, moisture_cond AS moisture_condition, weather_cond AS weather_condition,
    horizontal_align, vertical_align, other_feat AS other_feature,
    traffic_ctrls AS traffic_controls,
    (dui_involved IN ('Y', 'y')) IS TRUE AS dui_involved,
    (drugs_involved IN ('Y', 'y')) IS TRUE AS drugs_involved,
    int_total_units AS total_units, int_total_cas AS total_casualties,
    int_total_fats AS total_fatalities, int_total_si AS total_serious_injuries,
    int_total_mi AS total_minor_injuries, entity_code
FROM ints LEFT JOIN months USING (spelling)
