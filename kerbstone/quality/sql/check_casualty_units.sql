SELECT report_id, unit_number, count(*) AS orphan_rows
FROM {{stg_casualty}} ANTI JOIN {{stg_units}} USING (report_id, unit_number)
WHERE unit_number IS NOT NULL
GROUP BY ALL
