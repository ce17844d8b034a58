SELECT report_id, cell['unit_no'] AS unit_no, cell['unit_type'] AS unit_type,
    cell['veh_year'] AS veh_year, cell['veh_reg_state'] AS veh_reg_state,
    cell['postcode'] AS postcode, cell['sex'] AS sex, cell['age'] AS age,
    cell['lic_state'] AS lic_state, cell['licence_class'] AS licence_class,
    cell['licence_type'] AS licence_type, cell['direction_of_travel'] AS direction_of_travel,
    cell['unit_movement'] AS unit_movement, cell['number_occupants'] AS number_occupants,
    cell['no_of_cas'] AS no_of_cas, cell['towing'] AS towing, cell['rollover'] AS rollover,
    cell['fire'] AS fire, file_path
FROM {{line_fates}} WHERE table_type = 'Units' AND fate = 'loaded'
