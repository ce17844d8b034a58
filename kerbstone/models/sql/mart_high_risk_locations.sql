SELECT suburb, lga_name, postcode, count(*) AS total_crashes,
    sum(total_fatalities)::BIGINT AS total_fatalities,
    sum(total_serious_injuries)::BIGINT AS total_serious_injuries,
    sum(total_minor_injuries)::BIGINT AS total_minor_injuries,
    sum(total_casualties)::BIGINT AS total_casualties,
    count(*) FILTER (csef_severity = '4: Fatal') AS fatal_crashes,
    count(*) FILTER (csef_severity = '3: SI') AS serious_injury_crashes,
    count(*) FILTER (csef_severity = '2: MI') AS minor_injury_crashes,
    count(*) FILTER (csef_severity = '1: PDO') AS pdo_crashes,
    round(1e5 * sum(total_fatalities) / total_crashes) / 1000 AS fatality_rate_pct,
    round(1e4 * count(*) FILTER (dui_involved) / total_crashes) / 100 AS dui_rate_pct,
    round(favg(longitude), 6) AS avg_longitude, round(favg(latitude), 6) AS avg_latitude
FROM {{stg_crash}}
WHERE suburb IS NOT NULL AND lga_name IS NOT NULL
GROUP BY 1, 2, 3
