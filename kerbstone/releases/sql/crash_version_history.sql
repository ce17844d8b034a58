WITH sightings AS (
    SELECT stem, file_path, start_year, end_year,
        [cell['csef_severity'], cell['crash_type'], cell['suburb'], cell['total_cas']] AS state
    FROM {{release_records}}
    WHERE table_type = 'Crash' AND start_year IS NOT NULL AND status = 'ok' AND stem IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_path, stem)
), marked AS (
    SELECT *, row_number() OVER releases AS step,
        state IS DISTINCT FROM lag(state) OVER releases AS is_new
    FROM sightings
    WINDOW releases AS (PARTITION BY stem ORDER BY end_year, start_year DESC, file_path DESC)
), numbered AS (
    SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY stem ORDER BY step)::INTEGER AS version
    FROM marked
)
SELECT stem, version, state[1] AS csef_severity, state[2] AS crash_type, state[3] AS suburb,
    state[4] AS total_cas, arg_min(file_path, step) AS from_file,
    lead(arg_min(file_path, step)) OVER (PARTITION BY stem ORDER BY version) AS until_file,
    count(*) AS sightings
FROM numbered GROUP BY stem, version, state
