WITH tagged AS (
    SELECT DISTINCT year, month, day, time, suburb, string_split(report_id, '-')[-1] AS tag
    FROM raw_crash WHERE report_id IS NOT NULL
)
SELECT * EXCLUDE (tag), string_agg(tag, ',' ORDER BY tag) AS release_tags, count(*) AS release_count
FROM tagged GROUP BY ALL HAVING release_count > 1
