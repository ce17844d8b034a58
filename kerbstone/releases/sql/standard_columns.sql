SELECT 'Crash' AS table_type, unnest([
    'report_id', 'stats_area', 'suburb', 'postcode', 'lga_name', 'accloc_x', 'accloc_y',
    'position_type', 'unique_loc', 'year', 'month', 'day', 'time', 'crash_date_time',
    'csef_severity', 'crash_type', 'daynight', 'unit_resp', 'area_speed', 'road_surface',
    'moisture_cond', 'weather_cond', 'horizontal_align', 'vertical_align', 'other_feat',
    'traffic_ctrls', 'dui_involved', 'drugs_involved', 'total_units', 'total_cas', 'total_fats',
    'total_si', 'total_mi', 'entity_code'
]) AS column_name
UNION ALL SELECT 'Casualty' AS table_type, unnest([
    'report_id', 'und_unit_number', 'casualty_number', 'casualty_type', 'sex', 'age',
    'injury_extent', 'position_in_veh', 'seat_belt', 'helmet', 'thrown_out', 'hospital'
]) AS column_name
UNION ALL SELECT 'Units' AS table_type, unnest([
    'report_id', 'unit_no', 'unit_type', 'veh_year', 'veh_reg_state', 'postcode', 'sex', 'age',
    'lic_state', 'licence_class', 'licence_type', 'direction_of_travel', 'unit_movement',
    'number_occupants', 'no_of_cas', 'towing', 'rollover', 'fire'
]) AS column_name
