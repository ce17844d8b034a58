WITH ints AS (
    SELECT *,
        TRY_CAST(round(TRY_CAST(
            regexp_extract(COLUMNS('^(unit_no|veh_year|age|number_occupants|no_of_cas)$'),
                '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
        AS DOUBLE)) AS INTEGER) AS "int_\1",
        coalesce(list_contains(['Y', 'y'], COLUMNS('^(towing|rollover|fire)$')), false) AS "yes_\1"
    FROM raw_units WHERE report_id IS NOT NULL
)
SELECT report_id, int_unit_no AS unit_number, unit_type, int_veh_year AS vehicle_year,
    veh_reg_state AS vehicle_reg_state, postcode AS driver_postcode, sex AS driver_sex,
    int_age AS driver_age, lic_state AS licence_state, licence_class, licence_type,
    direction_of_travel, unit_movement, int_number_occupants AS number_occupants,
    int_no_of_cas AS casualties_in_unit, yes_towing AS is_towing, yes_rollover AS rolled_over,
    yes_fire AS caught_fire
FROM ints
