SELECT report_id, unit_number, unit_type, vehicle_year,
    coalesce(band, 'Unknown') AS vehicle_age_group, casualties_in_unit, is_towing, rolled_over,
    caught_fire, crash_year, csef_severity, crash_type, dui_involved, drugs_involved
FROM {{stg_units}}
LEFT JOIN {{stg_crash}} USING (report_id)
LEFT JOIN (VALUES
    ('0–2 years', 2022, 2147483647), ('3–5 years', 2019, 2021), ('6–10 years', 2014, 2018),
    ('11–20 years', 2004, 2013), ('20+ years', -2147483648, 2003)
) AS bands(band, earliest, latest) ON vehicle_year BETWEEN earliest AND latest
