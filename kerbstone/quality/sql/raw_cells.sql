SELECT *, regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *') AS is_number FROM (
    SELECT 'raw_crash' AS table_name, *
    FROM (SELECT report_id IS NOT NULL AS has_id, * FROM raw_crash)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (has_id))))
    UNION ALL SELECT 'raw_units', *
    FROM (SELECT report_id IS NOT NULL AS has_id, * FROM raw_units)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (has_id))))
    UNION ALL SELECT 'raw_casualty', *
    FROM (SELECT report_id IS NOT NULL AS has_id, * FROM raw_casualty)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (has_id))))
)
