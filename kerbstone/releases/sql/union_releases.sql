WITH standard AS (
    SELECT table_type, list(column_name) AS names FROM {{standard_columns}} GROUP BY 1
)
SELECT line_id, file_path, report_id, cell['und_unit_number'] AS und_unit_number,
    cell['casualty_number'] AS casualty_number, cell['casualty_type'] AS casualty_type,
    cell['sex'] AS sex, cell['age'] AS age, cell['injury_extent'] AS injury_extent,
    cell['position_in_veh'] AS position_in_veh, cell['seat_belt'] AS seat_belt,
    cell['helmet'] AS helmet, cell['thrown_out'] AS thrown_out, cell['hospital'] AS hospital,
    coalesce(list_count([cell[name] FOR name IN map_keys(cell) IF name NOT IN names]), 0)::INTEGER
        AS extra_cells
FROM {{release_records}} JOIN standard USING (table_type)
WHERE table_type = 'Casualty' AND start_year IS NOT NULL AND status = 'ok'
