WITH earlier AS (
    WITH release_files AS (
        SELECT * FROM release_files WHERE epoch(landed_at) < epoch(TIMESTAMP '2026-01-01')
    ), raw_crash AS {{merge_crash_releases}}, raw_units AS {{merge_unit_releases}},
    raw_casualty AS {{merge_casualty_releases}}
    SELECT * FROM {{mart_cells}}
), later AS (
    WITH raw_crash AS {{merge_crash_releases}}, raw_units AS {{merge_unit_releases}},
    raw_casualty AS {{merge_casualty_releases}}
    SELECT * FROM {{mart_cells}}
)
SELECT mart, key[1] AS dim1, key[2] AS dim2, key[3] AS dim3, key[4] AS dim4, key[5] AS dim5,
    key[6] AS dim6, measure, later.value, earlier.value AS previous_value
FROM later LEFT JOIN earlier USING (mart, key, measure)
