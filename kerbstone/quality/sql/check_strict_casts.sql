SELECT table_name, column_name, value AS bad_value, count(*) AS row_count
FROM {{raw_cells}}
WHERE has_id AND value IS NOT NULL
    AND column_name IN ('accloc_x', 'accloc_y', 'year', 'day', 'total_units', 'total_cas',
        'total_fats', 'total_si', 'total_mi', 'unit_no', 'number_occupants', 'no_of_cas',
        'und_unit_number', 'casualty_number')
    AND NOT (is_number AND if(column_name LIKE 'accloc%', isfinite(TRY_CAST(value AS DOUBLE)),
        round(TRY_CAST(value AS DOUBLE)) BETWEEN -2147483648 AND 2147483647))
GROUP BY ALL
