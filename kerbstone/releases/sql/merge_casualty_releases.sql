SELECT report_id, cell['und_unit_number'] AS und_unit_number,
    cell['casualty_number'] AS casualty_number, cell['casualty_type'] AS casualty_type,
    cell['sex'] AS sex, cell['age'] AS age, cell['injury_extent'] AS injury_extent,
    cell['position_in_veh'] AS position_in_veh, cell['seat_belt'] AS seat_belt,
    cell['helmet'] AS helmet, cell['thrown_out'] AS thrown_out, cell['hospital'] AS hospital,
    file_path
FROM {{line_fates}} WHERE table_type = 'Casualty' AND fate = 'loaded'
