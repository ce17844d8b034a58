WITH ints AS (
    SELECT *,
        TRY_CAST(round(TRY_CAST(
            regexp_extract(COLUMNS('^(und_unit_number|casualty_number|age)$'),
                '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
        AS DOUBLE)) AS INTEGER) AS "int_\1",
        nullif(regexp_replace(hospital, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS hospital_name
    FROM raw_casualty WHERE report_id IS NOT NULL
)
SELECT report_id, int_und_unit_number AS unit_number, int_casualty_number AS casualty_number,
    casualty_type, sex, int_age AS age, injury_extent, position_in_veh AS position_in_vehicle,
    seat_belt, helmet, (thrown_out IN ('Y', 'y')) IS TRUE AS thrown_out,
    hospital_name IS NOT NULL AS hospitalised, hospital_name
FROM ints
