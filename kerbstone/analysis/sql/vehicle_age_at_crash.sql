SELECT crash_year, unit_type, count(*) AS units, count(age) AS aged_units, avg(age) AS mean_age,
    median(age) AS median_age, count(*) FILTER (age > 20) AS over_20_units
FROM (SELECT *, crash_year::DOUBLE - vehicle_year AS age FROM {{unit_context}})
WHERE crash_year IS NOT NULL AND unit_type IS NOT NULL
GROUP BY 1, 2
