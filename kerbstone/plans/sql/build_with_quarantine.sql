WITH conflicted AS (
    SELECT report_id FROM raw_crash AS r
    SEMI JOIN {{check_single_release}} AS c
        ON [r.year, r.month, r.day, r.time, r.suburb]
        IS NOT DISTINCT FROM [c.year, c.month, c.day, c.time, c.suburb]
), crashes AS (
    SELECT report_id,
        CASE WHEN count(*) OVER (PARTITION BY report_id) > 1 THEN 'repeated_key'
            WHEN report_id IN (FROM conflicted) THEN 'multi_release'
            WHEN crash_year IS NULL OR csef_severity IS NULL OR total_fatalities IS NULL
                OR total_casualties IS NULL THEN 'missing_value'
            WHEN csef_severity NOT IN ('1: PDO', '2: MI', '3: SI', '4: Fatal')
                OR day_or_night NOT IN ('Daylight', 'Night') THEN 'bad_value'
            ELSE 'kept' END AS outcome
    FROM {{stg_crash}}
), kept AS (
    SELECT report_id FROM crashes WHERE outcome = 'kept'
), outcomes(table_name, outcome) AS (
    SELECT 'raw_crash', outcome FROM crashes
    UNION ALL SELECT 'raw_units',
        CASE WHEN count(*) OVER (PARTITION BY report_id, unit_number) > 1 THEN 'repeated_key'
            WHEN report_id IN (FROM kept) THEN 'kept' ELSE 'orphan' END
    FROM {{stg_units}}
    UNION ALL SELECT 'raw_casualty',
        CASE WHEN count(*) OVER (PARTITION BY report_id, unit_number, casualty_number) > 1
                THEN 'repeated_key'
            WHEN casualty_type IS NULL THEN 'missing_value'
            WHEN casualty_type NOT IN ('Driver', 'Passenger', 'Pedestrian', 'Rider')
                THEN 'bad_value'
            WHEN report_id IN (FROM kept) THEN 'kept' ELSE 'orphan' END
    FROM {{stg_casualty}}
    UNION ALL SELECT 'raw_crash', 'null_id' FROM raw_crash WHERE report_id IS NULL
    UNION ALL SELECT 'raw_units', 'null_id' FROM raw_units WHERE report_id IS NULL
    UNION ALL SELECT 'raw_casualty', 'null_id' FROM raw_casualty WHERE report_id IS NULL
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
