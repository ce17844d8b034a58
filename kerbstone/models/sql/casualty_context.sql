SELECT report_id, unit_number, casualty_number, casualty_type, sex, age,
    coalesce(band, 'Unknown') AS age_group, injury_extent, hospitalised, thrown_out,
    crash_year, csef_severity, crash_type
FROM {{stg_casualty}}
LEFT JOIN {{stg_crash}} USING (report_id)
LEFT JOIN {{age_bands}} ON age BETWEEN youngest AND oldest
