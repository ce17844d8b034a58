SELECT *, count(*) AS row_count FROM (
    SELECT 'stg_crash' AS table_name, 'csef_severity' AS column_name, csef_severity AS bad_value
    FROM {{stg_crash}} WHERE csef_severity NOT IN ('1: PDO', '2: MI', '3: SI', '4: Fatal')
    UNION ALL SELECT 'stg_crash', 'day_or_night', day_or_night
    FROM {{stg_crash}} WHERE day_or_night NOT IN ('Daylight', 'Night')
    UNION ALL SELECT 'stg_casualty', 'casualty_type', casualty_type
    FROM {{stg_casualty}} WHERE casualty_type NOT IN ('Driver', 'Passenger', 'Pedestrian', 'Rider')
    UNION ALL SELECT 'mart_casualty_demographics', 'age_group', age_group
    FROM {{mart_casualty_demographics}}
    WHERE age_group <> 'Unknown' AND age_group NOT IN (SELECT band FROM {{age_bands}})
) GROUP BY ALL
