WITH earlier AS (
    WITH release_files AS (
        SELECT * FROM release_files WHERE epoch(landed_at) < epoch(TIMESTAMP '2026-01-01')
    ), raw_crash AS {{merge_crash_releases}}
    SELECT * FROM {{mart_crash_severity_trends}}
), later AS (
    WITH raw_crash AS {{merge_crash_releases}}
    SELECT * FROM {{mart_crash_severity_trends}}
), differing AS (
    (FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier)
)
SELECT *, crash_year IN (SELECT crash_year FROM differing) AS year_changed FROM later
