SELECT crash_year, age_group, sex, casualty_type, injury_extent, csef_severity,
    count(*) AS total_casualties, count(*) FILTER (hospitalised) AS hospitalised_count,
    round(1e4 * hospitalised_count / total_casualties) / 100 AS hospitalisation_rate_pct,
    0::BIGINT AS no_seatbelt_count, count(*) FILTER (thrown_out) AS thrown_out_count
FROM {{casualty_context}}
WHERE sex IS NOT NULL AND casualty_type IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
