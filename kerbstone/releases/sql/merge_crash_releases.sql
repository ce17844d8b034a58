SELECT report_id, cell['stats_area'] AS stats_area, cell['suburb'] AS suburb,
    cell['postcode'] AS postcode, cell['lga_name'] AS lga_name, cell['accloc_x'] AS accloc_x,
    cell['accloc_y'] AS accloc_y, cell['position_type'] AS position_type,
    cell['unique_loc'] AS unique_loc, cell['year'] AS year, cell['month'] AS month,
    cell['day'] AS day, cell['time'] AS time, cell['crash_date_time'] AS crash_date_time,
    cell['csef_severity'] AS csef_severity, cell['crash_type'] AS crash_type,
    cell['daynight'] AS daynight, cell['unit_resp'] AS unit_resp, cell['area_speed'] AS area_speed,
    cell['road_surface'] AS road_surface, cell['moisture_cond'] AS moisture_cond,
    cell['weather_cond'] AS weather_cond, cell['horizontal_align'] AS horizontal_align,
    cell['vertical_align'] AS vertical_align, cell['other_feat'] AS other_feat,
    cell['traffic_ctrls'] AS traffic_ctrls, cell['dui_involved'] AS dui_involved,
    cell['drugs_involved'] AS drugs_involved, cell['total_units'] AS total_units,
    cell['total_cas'] AS total_cas, cell['total_fats'] AS total_fats, cell['total_si'] AS total_si,
    cell['total_mi'] AS total_mi, cell['entity_code'] AS entity_code, file_path
FROM {{line_fates}} WHERE table_type = 'Crash' AND fate = 'loaded'
