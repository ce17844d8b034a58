SELECT report_id, file_path, line_id, cell['year'] AS year, cell['suburb'] AS suburb,
    cell['csef_severity'] AS csef_severity, cell['crash_type'] AS crash_type
FROM {{line_fates}} WHERE table_type = 'Crash' AND fate = 'loaded'
