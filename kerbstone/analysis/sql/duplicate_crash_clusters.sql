WITH RECURSIVE ids AS (
    SELECT *, string_split(report_id, '-')[-1] AS tag,
        regexp_replace(report_id, '-[^-]*$', '') AS stem
    FROM raw_crash
), links(id, other) AS (
    SELECT a.report_id, b.report_id FROM ids AS a JOIN ids AS b USING (stem)
    WHERE a.report_id <> b.report_id
    UNION
    SELECT a.report_id, b.report_id
    FROM ids AS a JOIN ids AS b USING (year, month, day, time, suburb) WHERE a.tag <> b.tag
), reached(id, other) AS (
    FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id AS report_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
