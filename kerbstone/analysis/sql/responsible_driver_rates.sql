WITH numbered AS (
    SELECT report_id, round(TRY_CAST(
        regexp_extract(responsible_unit, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)) AS number
    FROM {{stg_crash}} WHERE total_units = 2
), culprits AS (
    SELECT report_id, min(number) AS culprit FROM numbered WHERE number IN (1, 2) GROUP BY 1
)
SELECT band AS age_group, driver_sex, count(*) FILTER (unit_number = culprit) AS responsible,
    count(*) FILTER (unit_number <> culprit) AS not_responsible,
    responsible / nullif(not_responsible, 0) AS responsibility_ratio
FROM {{stg_units}}
JOIN culprits USING (report_id)
JOIN {{age_bands}} ON driver_age BETWEEN youngest AND oldest
WHERE unit_number IN (1, 2)
GROUP BY 1, 2
