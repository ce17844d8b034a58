SELECT crash_year, csef_severity, count(*) AS total_crashes,
    sum(total_fatalities)::BIGINT AS total_fatalities,
    sum(total_serious_injuries)::BIGINT AS total_serious_injuries,
    sum(total_minor_injuries)::BIGINT AS total_minor_injuries,
    sum(total_casualties)::BIGINT AS total_casualties,
    count(*) FILTER (dui_involved) AS dui_crashes, count(*) FILTER (drugs_involved) AS drug_crashes,
    round(1e4 * dui_crashes / total_crashes) / 100 AS dui_rate_pct,
    round(1e4 * drug_crashes / total_crashes) / 100 AS drug_rate_pct
FROM {{stg_crash}}
WHERE crash_year IS NOT NULL AND csef_severity IS NOT NULL
GROUP BY 1, 2
